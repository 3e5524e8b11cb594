"""Build JSON documents per trip or per station-day, and flatten documents back into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, lit, sort_array

from spokehouse.functions.dates import truncate_to_day
from spokehouse.functions.json_values import (
    extract_integer,
    json_object,
    deserialize_json,
    serialize_json,
    extract_string,
    extract_timestamp,
)
from spokehouse.operators.documents import flatten, build_nested_documents
from spokehouse.operators.groups import deduplicate_with_counts
from spokehouse.operators.joins import join_groups

_STATION_DAY_SCHEMA = """
    stationName STRING, day TIMESTAMP_NTZ,
    trips ARRAY<STRUCT<duration BIGINT, endStation STRING, membershipType STRING,
                       userDetails STRUCT<userType STRING, userbirthYear BIGINT>>>
"""


def build_trip_documents(trips: DataFrame) -> DataFrame:
    """Build one document per trip, including the user types seen at its start station that day."""
    trips_with_day = trips.withColumn("day", truncate_to_day("starttime"))
    group_keys = ["start_station_id", "day"]
    user_types_df = trips_with_day.groupBy(*group_keys).agg(
        sort_array(collect_set("usertype")).alias("user_types")
    )
    document = json_object(
        StartStationName="start_station_name",
        day="day",
        userType="user_types",
        tripDetails=json_object(
            endStationName="end_station_name", duration="tripduration"
        ),
    )
    return join_groups(trips_with_day, user_types_df, group_keys).select(
        "start_station_name",
        "day",
        "user_types",
        "end_station_name",
        col("tripduration").alias("duration"),
        serialize_json(document).alias("document"),
    )


def _with_station_day(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"station_name": col("start_station_name"), "day": truncate_to_day("starttime")}
    )


def _nest_station_days(trips: DataFrame, element: Column) -> DataFrame:
    return build_nested_documents(
        _with_station_day(trips),
        header={"stationName": "station_name", "day": "day"},
        array_key="trips",
        element=element,
        totals={"trip_count": lit(1), "total_duration": col("tripduration")},
    )


def build_station_day_documents(trips: DataFrame) -> DataFrame:
    """Build one document per station name and day, listing its trips with rider details."""
    trip = json_object(
        startStation="start_station_name",
        duration="tripduration",
        endStation="end_station_name",
        membershipType="membership_type",
        userDetails=json_object(userType="usertype", userbirthYear="birth_year"),
    )
    return _nest_station_days(trips, trip)


def join_station_day_documents(trips: DataFrame) -> DataFrame:
    """Join each trip to the document listing all trips for its station name and day.

    Each document is built only once, but output size is still quadratic in the trips per
    station-day. Use ``build_station_day_documents`` for anything beyond a small subset.
    """
    trip = json_object(
        duration="tripduration",
        endStation="end_station_name",
        userbirthYear="birth_year",
        membershipType="membership_type",
        userType="usertype",
    )
    trip_keys_df = _with_station_day(trips).select("station_name", "day")
    return join_groups(
        trip_keys_df, _nest_station_days(trips, trip), trip_keys_df.columns
    )


def flatten_station_days(documents: DataFrame) -> DataFrame:
    """Flatten the JSON from ``build_station_day_documents`` into one row per trip.

    The schema is known, so documents are parsed directly into columns. ``start_time`` is the
    start of the trip's day.
    """
    parsed_df = documents.select(
        deserialize_json("document", _STATION_DAY_SCHEMA).alias("parsed")
    )
    return parsed_df.select(
        "parsed.day", "parsed.stationName", inline("parsed.trips")
    ).selectExpr(
        "day AS start_time",
        "stationName AS start_station",
        "duration",
        "endStation AS end_station",
        "membershipType AS membership_type",
        "userDetails.userType AS user_type",
        "string(userDetails.userbirthYear) AS user_birth_year",
    )


def flatten_archive(documents: DataFrame) -> DataFrame:
    """Flatten VARIANT documents from any source into the same rows as ``flatten_station_days``.

    Values that do not match the expected schema become null.
    """
    return flatten(
        documents,
        "trips",
        document_fields={
            "start_time": extract_timestamp("document", "day"),
            "start_station": extract_string("document", "stationName"),
        },
        element_fields={
            "duration": extract_integer("element", "duration"),
            "end_station": extract_string("element", "endStation"),
            "membership_type": extract_string("element", "membershipType"),
            "user_type": extract_string("element", "userDetails.userType"),
            "user_birth_year": extract_string("element", "userDetails.userbirthYear"),
        },
    )


def count_flattened_duplicates(trips: DataFrame) -> DataFrame:
    """Count the ``copies`` of each row that flattening every trip's station-day document yields.

    A station-day with n trips has n documents, each containing all n trips. The counts are
    computed by multiplication, so the n squared rows are never materialized.
    """
    flattened_df = trips.select(
        truncate_to_day("starttime").alias("start_time"),
        col("start_station_name").alias("start_station"),
        col("tripduration").alias("duration"),
        col("end_station_name").alias("end_station"),
        "membership_type",
        col("usertype").alias("user_type"),
        col("birth_year").cast("string").alias("user_birth_year"),
    )
    group_keys = ["start_time", "start_station"]
    deduplicated_df = deduplicate_with_counts(flattened_df)
    document_counts_df = deduplicated_df.groupBy(*group_keys).agg(
        F.sum("copies").alias("documents")
    )
    return (
        join_groups(deduplicated_df, document_counts_df, group_keys)
        .withColumn("copies", col("copies") * col("documents"))
        .drop("documents")
    )
