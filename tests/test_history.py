"""Tests for change-tracked tables: time travel, repairs, clones and compaction."""

from collections import Counter
from datetime import timedelta
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, udf, upper
from pyspark.sql.types import StructType

from spokehouse.operators import history
from spokehouse.sources.catalog import Database
from spokehouse.sources.inputs import read_table
from spokehouse.sources.tracked import ChangeTrackedTable
from tests.support import at, to_multiset, get_file_mtimes, create_df, get_physical_plan

DOCK_SCHEMA = "station bigint, name string"
START_TIME = at("2018-08-01T12:00")


@pytest.fixture
def table(spark, tmp_path):
    timestamps = (START_TIME + timedelta(minutes=n) for n in count())
    return ChangeTrackedTable(
        spark, str(tmp_path), StructType.fromDDL(DOCK_SCHEMA), lambda: next(timestamps)
    )


def values(df):
    return to_multiset(df.drop("row_id"))


def station(station_id):
    return col("station") == station_id


def test_time_travel_returns_every_snapshot(spark, table):
    initial_rows = [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    snapshots = {
        table.insert(create_df(spark, DOCK_SCHEMA, initial_rows)): initial_rows,
        table.update(station(1), {"name": upper("name")}): [
            (1, "A"),
            (1, "A"),
            *initial_rows[2:],
        ],
        table.delete(station(2)): [(1, "A"), (1, "A"), (None, "c")],
        table.insert(create_df(spark, DOCK_SCHEMA, [(2, "b")])): [
            (1, "A"),
            (1, "A"),
            *initial_rows[2:],
        ],
        table.delete(lit(True)): [],
    }
    for timestamp, rows in snapshots.items():
        assert values(table.as_of(timestamp)) == Counter(rows)
        assert to_multiset(table.as_of(timestamp)) == to_multiset(
            history.as_of(table.log.read(), timestamp)
        )
    assert values(table.as_of_offset(-5 * 60)) == Counter(initial_rows)
    with pytest.raises(ValueError, match="no history"):
        table.as_of(START_TIME - timedelta(microseconds=1))


def test_filtered_snapshot_reflects_updates_to_filter_column(spark, table):
    snapshots = {
        table.insert(
            create_df(spark, DOCK_SCHEMA, [(1, "a"), (2, "b"), (None, "c")])
        ): [(1, "a")],
        table.update(station(2), {"station": lit(1)}): [(1, "a"), (1, "b")],
        table.update(col("name") == "a", {"station": lit(3)}): [(1, "b")],
        table.delete(station(1)): [],
    }
    for timestamp, rows in snapshots.items():
        assert values(
            history.get_filtered_snapshot(table.log.read(), timestamp, station(1))
        ) == Counter(rows)


def test_duplicate_rows_get_unique_ids_across_commits(spark, table):
    duplicates_df = create_df(spark, DOCK_SCHEMA, [(1, "a")] * 10).repartition(3)
    for batch_df in (duplicates_df, duplicates_df.limit(0), duplicates_df):
        table.insert(batch_df)
    assert table.read().select("row_id").distinct().count() == 20


def test_update_rewrites_no_files_and_insert_only_read_avoids_shuffle(
    spark, table, tmp_path
):
    table.insert(create_df(spark, DOCK_SCHEMA, [(1, "a"), (2, "b")]))
    assert "Exchange" not in get_physical_plan(table.read())
    mtimes_before = get_file_mtimes(tmp_path)
    table.update(station(1), {"name": lit("x")})
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_repair_restores_column_and_preserves_later_writes(spark, table):
    loaded_at = table.insert(
        create_df(spark, DOCK_SCHEMA, [(1, "a"), (1, "a"), (2, "b")])
    )
    table.update(station(1), {"name": lit("mistake")})
    table.insert(create_df(spark, DOCK_SCHEMA, [(1, "mistake"), (3, "c")]))
    table.repair("name", station(1), loaded_at)
    assert values(table.read()) == {(1, "a"): 3, (2, "b"): 1, (3, "c"): 1}
    table.repair("name", station(3), loaded_at)
    assert values(table.read().filter(station(3))) == {(3, None): 1}


def test_ambiguous_repair_raises(spark, table):
    loaded_at = table.insert(create_df(spark, DOCK_SCHEMA, [(1, "a"), (1, None)]))
    table.update(station(1), {"name": lit("mistake")})
    with pytest.raises(history.AmbiguousRepairError):
        table.repair("name", station(1), loaded_at)
    assert values(table.read()) == {(1, "mistake"): 2}


def test_clone_remains_readable_after_replacing_source_table(spark):
    database = Database.in_work_folder(spark, "test")
    df = create_df(spark, DOCK_SCHEMA, [(1, "a")])
    table = database.create_tracked("docks", df.schema)
    loaded_at = table.insert(df)
    table.update(station(1), {"name": lit("mistake")})
    database.clone_tracked("clone", "docks", loaded_at)
    database.swap_in("clone", "docks")
    assert (
        values(database.tracked("docks").read())
        == to_multiset(database.read("docks"))
        == to_multiset(df)
    )
    assert not spark.catalog.tableExists(database.full_name("clone"))


def test_sql_reads_current_and_historical_snapshots(spark):
    def query_names(source):
        return sorted(
            row.name for row in database.sql(f"SELECT name FROM {source}").collect()
        )

    database = Database.in_work_folder(spark, "test")
    table = database.create_tracked("docks", StructType.fromDDL(DOCK_SCHEMA))
    assert query_names("docks") == []
    loaded_at = table.insert(
        create_df(spark, DOCK_SCHEMA, [(1, "a"), (1, "a"), (2, "b")])
    )
    database.tracked("docks").update(station(1), {"name": lit("x")})
    assert query_names("docks") == query_names("docks_at_offset(0)") == ["b", "x", "x"]
    assert query_names(f"docks_at('{loaded_at}')") == ["a", "a", "b"]
    assert query_names(
        f"docks_at_offset(-60, '{loaded_at + timedelta(minutes=1)}')"
    ) == ["a", "a", "b"]
    assert query_names("docks_at_offset(-3000)") == []


def test_undo_preserves_value_changed_and_restored_by_later_commits(spark, table):
    table.insert(create_df(spark, DOCK_SCHEMA, [(1, "A"), (2, "A"), (3, "A")]))
    table.update(lit(True), {"name": lit("B")})
    table.update(station(1), {"name": lit("C")})
    table.update(station(1), {"name": lit("B")})
    table.update(station(3), {"station": lit(4)})
    reverted_df = history.undo_updates(table.log.read(), commit=2)
    assert sorted(values(reverted_df)) == [(1, "B"), (2, "A"), (4, "A")]


def test_compaction_preserves_retained_snapshots(spark, awkward_dir):
    log_df = read_table(spark, awkward_dir, "trip_changes")
    compacted_df = history.compact(log_df, 23)
    assert compacted_df.count() < log_df.count()
    assert to_multiset(history.compact(compacted_df, 23)) == to_multiset(compacted_df)
    for commit in (23, 24, 34):
        up_to_commit = col("commit_seq") <= commit
        snapshots = [
            to_multiset(history.get_current_snapshot(df.filter(up_to_commit)))
            for df in (log_df, compacted_df)
        ]
        assert snapshots[0] == snapshots[1]


def test_update_is_captured_as_delete_and_insert_with_same_row_id(spark, table):
    table.insert(create_df(spark, DOCK_SCHEMA, [(1, "a"), (1, "x"), (None, "b")]))
    matched_rows = table.read().filter(station(1)).collect()
    table.update(station(1), {"name": lit("x")})
    changes_df = table.log.read(after=1).filter("metadata_isupdate")
    assert to_multiset(
        changes_df.select("row_id", "metadata_action", "name")
    ) == Counter(
        change
        for row in matched_rows
        for change in ((row.row_id, "DELETE", row.name), (row.row_id, "INSERT", "x"))
    )


def test_commit_writes_rows_exactly_once_despite_task_retries(spark, table):
    @udf("string")
    def flaky_name_udf(station_id):
        if station_id % 50 == 25 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return str(station_id)

    df = spark.range(200, numPartitions=4).toDF("station")
    table.insert(df.withColumn("name", flaky_name_udf("station")))
    assert table.log.notes(1)["row_count"] == 200
    assert table.read().select("row_id").distinct().count() == 200
    assert values(table.read()) == Counter(
        (station_id, str(station_id)) for station_id in range(200)
    )
