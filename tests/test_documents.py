"""Tests for trip JSON documents against a plain Python reference implementation."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, time

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import concat, explode, lit, repeat, sequence

from spokehouse.operators.documents import parse_valid_records
from spokehouse.plans import documents
from spokehouse.reports import trip_documents
from spokehouse.schemas import TABLES, TRIPS
from spokehouse.sources.inputs import read_table
from spokehouse.sources.json_records import sift_records, store_records
from tests.support import at, to_multiset, create_df, records, write_tables


def members(**fields):
    return {key: value for key, value in fields.items() if value is not None}


def day(trip):
    return datetime.combine(trip["starttime"], time.min)


def canonicalize_document(document):
    """Serialize a document with sorted keys and trips for order-independent comparison."""
    if "trips" in document:
        document["trips"].sort(key=lambda trip: json.dumps(trip, sort_keys=True))
    return json.dumps(document | {"day": str(at(str(document["day"])))}, sort_keys=True)


def summary(df):
    rows = df.collect()
    return Counter(
        (repr(row[:-1]), canonicalize_document(json.loads(row.document)))
        for row in rows
    )


def get_june_trips(data_dir, first_day, last_day, station=None):
    return [
        trip
        for trip in records(data_dir, "trips")
        if trip["starttime"]
        and date(2018, 6, first_day)
        <= trip["starttime"].date()
        <= date(2018, 6, last_day)
        and station in (None, trip["start_station_id"])
    ]


def station_days(trips, build_element):
    """Yield the expected document summary and trip count for each station and day."""
    groups = defaultdict(list)
    for trip in trips:
        groups[trip["start_station_name"], day(trip)].append(trip)
    for (station_name, trip_day), group in groups.items():
        durations = [
            trip["tripduration"] for trip in group if trip["tripduration"] is not None
        ]
        column_values = (
            station_name,
            trip_day,
            len(group),
            sum(durations) if durations else None,
        )
        document = members(
            stationName=station_name,
            day=trip_day,
            trips=list(map(build_element, group)),
        )
        yield (repr(column_values), canonicalize_document(document)), len(group)


def build_ride_details(trip):
    return members(
        duration=trip["tripduration"],
        endStation=trip["end_station_name"],
        membershipType=trip["membership_type"],
    )


def build_rider_details(trip):
    return members(userType=trip["usertype"], userbirthYear=trip["birth_year"])


def test_trip_documents(spark, data_dir):
    trips = get_june_trips(data_dir, 9, 10, station=239)
    expected = Counter()
    for trip in trips:
        start_name, end_name, duration = (
            trip[column]
            for column in ("start_station_name", "end_station_name", "tripduration")
        )
        user_types = sorted(
            {other["usertype"] for other in trips if day(other) == day(trip)} - {None}
        )
        details = members(endStationName=end_name, duration=duration)
        document = members(
            StartStationName=start_name,
            day=day(trip),
            userType=user_types,
            tripDetails=details,
        )
        expected[
            repr((start_name, day(trip), user_types, end_name, duration)),
            canonicalize_document(document),
        ] += 1
    assert summary(documents.trip_documents(spark, data_dir)) == expected


def test_each_trip_includes_its_station_day_trip_list(spark, data_dir):
    trips = get_june_trips(data_dir, 9, 10, station=239)
    expected = station_days(
        trips, lambda trip: build_ride_details(trip) | build_rider_details(trip)
    )
    assert summary(documents.station_trip_list_documents(spark, data_dir)) == dict(
        expected
    )


def test_one_document_per_station_day(spark, data_dir):
    def build_element(trip):
        extra_fields = members(
            startStation=trip["start_station_name"],
            userDetails=build_rider_details(trip),
        )
        return build_ride_details(trip) | extra_fields

    expected = Counter(
        dict(station_days(get_june_trips(data_dir, 1, 7), build_element)).keys()
    )
    assert summary(documents.station_day_document_table(spark, data_dir)) == expected


def replicate_trip(spark, num_copies):
    trip_df = create_df(
        spark, TRIPS, [{"starttime": at("2018-06-01"), "tripduration": 1}]
    )
    return trip_df.withColumn(
        "copy", explode(sequence(lit(1), lit(num_copies)))
    ).repartition(5)


def test_large_station_day_group_produces_single_document(spark):
    [row] = trip_documents.build_station_day_documents(
        replicate_trip(spark, 500_001)
    ).collect()
    assert (
        row.trip_count
        == row.total_duration
        == len(json.loads(row.document)["trips"])
        == 500_001
    )


def test_trip_lists_are_complete_across_partitions(spark):
    rows = trip_documents.join_station_day_documents(
        replicate_trip(spark, 25)
    ).collect()
    assert [len(json.loads(row.document)["trips"]) for row in rows] == [25] * 25


def test_document_exceeding_size_limit_raises(spark, monkeypatch):
    monkeypatch.setattr("spokehouse.operators.documents.MAX_DOCUMENT_BYTES", 1000)
    with pytest.raises(
        SparkRuntimeException, match="too large for one document.*2018-06-01"
    ):
        trip_documents.build_station_day_documents(replicate_trip(spark, 100)).collect()


def test_record_exceeding_parser_limit_raises_instead_of_being_dropped(spark):
    def count_parsed_records(note_length):
        json_col = concat(lit('{"note": "'), repeat("id", note_length), lit('"}'))
        return parse_valid_records(
            spark.range(1).select(json_col.alias("raw_json")), "raw_json"
        ).count()

    assert count_parsed_records(19_000_000) == 1
    with pytest.raises(SparkRuntimeException, match="too large to parse"):
        count_parsed_records(22_000_000)


def test_numbers_read_as_strings_preserve_formatting(spark, tmp_path):
    # Synthetic test records.
    numbers = ["12.0", "1234567890" * 4, "1e3", "-0", "0.10", "12.5", "7"]
    json_strings = [
        f'{{"city": "a: 1.0 \\" 2", "phone": {number}, "id": 2.50}}'
        for number in numbers
    ]
    input_dir = write_tables(
        tmp_path, people_json=[(raw_json, None) for raw_json in json_strings]
    )
    people_df = documents.people_typed_view(spark, input_dir).select(
        "id", "city", "phone_number"
    )
    assert to_multiset(people_df) == Counter(
        (3, 'a: 1.0 " 2', number) for number in numbers
    )


def test_archive_and_station_day_flattening_match_for_valid_documents(
    spark, awkward_dir
):
    nested_df = trip_documents.build_station_day_documents(
        read_table(spark, awkward_dir, "trips")
    )
    flattened_archive_df = trip_documents.flatten_archive(
        parse_valid_records(nested_df, "document")
    )
    assert to_multiset(flattened_archive_df) == to_multiset(
        trip_documents.flatten_station_days(nested_df)
    )


@pytest.mark.parametrize("take_in", [store_records, sift_records])
def test_ingestion_preserves_all_keys_and_rejected_raw_json(spark, tmp_path, take_in):
    # Synthetic test records.
    record = {
        "id": 1,
        "email": "a@example.org",
        "Email": None,
        "extra": {"list": [1, "2"]},
    }
    invalid_rows = [(None, None), ("[]", None), ('{"id": 1', at("2018-06-01"))]
    input_df = create_df(
        spark, TABLES["people_json"], [(json.dumps(record), None), *invalid_rows]
    )
    result = take_in(input_df, str(tmp_path / "people"))
    assert [row.document.toPython() for row in result.documents.collect()] == [record]
    assert to_multiset(result.rejected) == Counter(invalid_rows)
