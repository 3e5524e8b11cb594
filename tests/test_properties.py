"""Property-based tests for serialization round trips and write replay."""

import csv
import io
from collections import Counter
from datetime import datetime, time

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from spokehouse.reports import trip_documents
from spokehouse.schemas import BIGINT, DOUBLE, STRING, TABLES, TIMESTAMP, TRIPS
from spokehouse.sources import parquet_files
from spokehouse.sources.stage import Stage
from spokehouse.sources.tables import Table
from spokehouse.sources.tracked import ChangeTrackedTable
from spokehouse.sources.work import new_work_folder
from spokehouse.warehouse import create_trip_loader
from tests.support import to_multiset, create_df

# Each example runs several Spark jobs, so generate only a few examples with many rows each.
fast_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def trip_lists(text_strategy):
    strategies_by_type = {
        BIGINT: st.integers(-(2**57), 2**57),
        DOUBLE: st.floats(-180, 180, width=32),
        TIMESTAMP: st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
        STRING: text_strategy,
    }
    trip_strategy = st.tuples(
        *[st.none() | strategies_by_type[field.dataType] for field in TRIPS]
    )
    return st.lists(trip_strategy, min_size=15, max_size=30)


def to_csv_line(row, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
    return buffer.getvalue()


@fast_settings
@given(
    rows=trip_lists(
        st.text(st.characters(codec="utf-8", exclude_characters="\n"), min_size=1)
    )
)
def test_csv_round_trip_preserves_rows_for_each_quoting_style(spark, rows):
    quoting_styles = (csv.QUOTE_ALL, csv.QUOTE_NONNUMERIC, csv.QUOTE_MINIMAL)
    lines = [
        (f"{quoting}.csv", line_no, None, to_csv_line(row, quoting))
        for quoting in quoting_styles
        for line_no, row in enumerate(rows, 1)
    ]
    loader = create_trip_loader(
        Stage(spark, new_work_folder(spark, "stage")), new_work_folder(spark, "tables")
    )
    loader.stage.put(create_df(spark, TABLES["trip_file_lines"], lines))
    loader.load()
    assert to_multiset(loader.table.read().select(TRIPS.names)) == Counter(
        rows * len(quoting_styles)
    )


@fast_settings
@given(rows=trip_lists(st.text()))
def test_parquet_round_trip_preserves_rows(spark, rows):
    export_dir = new_work_folder(spark, "export")
    table = Table(spark, new_work_folder(spark, "table"), TRIPS)
    parquet_files.unload(create_df(spark, TRIPS, rows), export_dir)
    parquet_files.load_parquet_folders(table, export_dir)
    assert to_multiset(table.read()) == Counter(rows)


@fast_settings
@given(rows=trip_lists(st.text()), tasks=st.sampled_from([1, 4]))
def test_nest_and_flatten_round_trip_preserves_trips(spark, rows, tasks):
    trips_df = create_df(spark, TRIPS, rows)
    expected = Counter(
        (
            trip.starttime and datetime.combine(trip.starttime, time.min),
            trip.start_station_name,
            trip.tripduration,
            trip.end_station_name,
            trip.membership_type,
            trip.usertype,
            None if trip.birth_year is None else str(trip.birth_year),
        )
        for trip in trips_df.collect()
    )
    nested_df = trip_documents.build_station_day_documents(trips_df.repartition(tasks))
    assert to_multiset(trip_documents.flatten_station_days(nested_df)) == expected


write_operations = st.tuples(
    st.sampled_from(["insert", "update", "delete"]), st.integers(0, 2)
)


@fast_settings
@given(steps=st.lists(write_operations, min_size=4, max_size=6))
def test_snapshots_match_replayed_writes(spark, steps):
    table = ChangeTrackedTable(
        spark, new_work_folder(spark, "table"), StructType.fromDDL("n bigint")
    )
    values, snapshots = [], {}
    for operation, n in steps:
        if operation == "insert":
            timestamp = table.insert(
                create_df(spark, table.schema, [(n,), (n,), (n + 1,)])
            )
            values = [*values, n, n, n + 1]
        elif operation == "update":
            timestamp = table.update(col("n") == n, {"n": col("n") + 1})
            values = [value + (value == n) for value in values]
        else:
            timestamp = table.delete(col("n") == n)
            values = [value for value in values if value != n]
        snapshots[timestamp] = sorted(values)
    for timestamp, expected in snapshots.items():
        assert sorted(row.n for row in table.as_of(timestamp).collect()) == expected
