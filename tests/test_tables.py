"""Test path-based and catalog tables, Parquet import and export, and work directories."""

import tempfile
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import NumberFormatException, SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from spokehouse.operators.rows import conform_to_schema
from spokehouse.schemas import TRIPS
from spokehouse.sources import parquet_files
from spokehouse.sources.batches import BatchTable
from spokehouse.sources.catalog import Database
from spokehouse.sources.files import FileSystem
from spokehouse.sources.tables import MonthlyTable, Table
from spokehouse.sources.work import materialize, get_checkpoint_root, work_scope
from spokehouse.warehouse import rebuild_facts
from tests.support import at, to_multiset, get_file_mtimes, create_df, rides

ITEMS = "id bigint, name string"


@pytest.fixture
def database(spark):
    return Database.in_work_folder(spark, "test")


def test_conform_to_schema_is_case_insensitive_and_rounds_to_integers(spark):
    df = create_df(spark, "extra int, B string, `a.x` double", [(1, "2.5", -2.5)])
    target_schema = StructType.fromDDL("`a.x` bigint, b int, missing date")
    assert conform_to_schema(df, target_schema).schema == target_schema
    assert to_multiset(conform_to_schema(df, target_schema)) == Counter([(-3, 3, None)])
    with pytest.raises(ValueError, match="several columns"):
        conform_to_schema(df.toDF("b", "B", "c"), target_schema)


def test_export_is_idempotent(spark, tmp_path):
    df = create_df(spark, ITEMS, [(1, ""), (1, ""), (None, None)])
    parquet_files.unload(df, str(tmp_path / "export"))
    exported_df = parquet_files.unload(df, str(tmp_path / "export"))
    assert exported_df.columns == ["ID", "NAME"]
    assert to_multiset(exported_df) == to_multiset(df)


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        parquet_files.unload(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_multi_directory_load_is_atomic(spark, tmp_path):
    old_dir, new_dir, invalid_dir = (
        str(tmp_path / name) for name in ("old", "new", "bad")
    )
    create_df(spark, "id string", [("1",)]).write.parquet(old_dir)
    create_df(
        spark, "NAME string, SOURCE string, ID int", [("b", "x", 2)]
    ).write.parquet(new_dir)
    create_df(spark, "id string", [("one",)]).write.parquet(invalid_dir)
    table = Table(spark, str(tmp_path / "table"), StructType.fromDDL(ITEMS))

    with pytest.raises(NumberFormatException):
        parquet_files.load_parquet_folders(table, old_dir, invalid_dir)
    assert table.read().isEmpty()
    parquet_files.load_parquet_folders(table, old_dir, new_dir)
    assert to_multiset(table.read()) == Counter([(1, None), (2, "b")])


def test_replace_month_does_not_rewrite_other_partitions(spark, tmp_path):
    june = date(2018, 6, 15)
    source_df = rides(
        spark, ("2018-05-31T23:59", 1), ("2018-06-01", 2), ("2018-06-01", 2)
    )
    table = MonthlyTable(spark, str(tmp_path), TRIPS, "starttime")
    table.append(source_df)
    table.append(source_df)
    may_mtimes = get_file_mtimes(tmp_path / "month=2018-05-01")

    for _ in range(2):
        table.replace_month(june, source_df)
        assert to_multiset(table.read().select("tripduration")) == {(1,): 2, (2,): 2}
    table.replace_month(june, source_df.limit(0))
    assert table.read(june).isEmpty()
    assert get_file_mtimes(tmp_path / "month=2018-05-01") == may_mtimes


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), StructType.fromDDL("id bigint"), "batch")
    assert table.append(1, spark.range(3), top=F.max("id")) == {
        "top": 2,
        "row_count": 3,
    }
    assert table.append(1, spark.range(9)) == {"top": 2, "row_count": 3}
    with pytest.raises(SparkRuntimeException):
        table.append(
            2, spark.range(3, numPartitions=1).filter("assert_true(id < 2) IS NULL")
        )

    assert table.numbers() == [1]
    assert spark.read.parquet(str(tmp_path)).count() == 3
    table.truncate()
    table.append(1, spark.range(3))
    assert table.read().columns == ["id", "batch"] and table.read().isEmpty()
    assert spark.read.parquet(str(tmp_path)).select("id", "batch").isEmpty()


def test_truncate_preserves_batch_ids_and_rejects_unrelated_files(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), StructType.fromDDL("id bigint"), "batch")
    for batch_id in (1, 2):
        table.append(batch_id, spark.range(3))
    table.truncate()
    for batch_id in (1, 2, 3):
        table.append(batch_id, spark.range(1))
    assert table.last() == 3 and to_multiset(spark.read.parquet(str(tmp_path))) == {
        (0, 3): 1
    }
    (tmp_path / "_notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        table.truncate()


def test_compaction_preserves_rows_and_skips_already_compact_partitions(
    spark, tmp_path
):
    table = MonthlyTable(spark, str(tmp_path), TRIPS, "starttime")
    table.append(rides(spark, ("2018-05-01", 1)))
    for day in range(1, 5):
        table.append(
            create_df(spark, TRIPS, [{"starttime": at(f"2018-06-0{day}")}] * 5 + [{}])
        )
    rows = to_multiset(table.read())
    may_mtimes = get_file_mtimes(tmp_path / "month=2018-05-01")

    table.compact(rows_per_file=10)
    file_counts = {row.month: row.files for row in table.file_counts().collect()}
    assert (
        to_multiset(table.read()) == rows
        and file_counts[None] == 1
        and file_counts[date(2018, 6, 1)] <= 2
    )
    assert get_file_mtimes(tmp_path / "month=2018-05-01") == may_mtimes
    compacted_mtimes = get_file_mtimes(tmp_path)
    table.compact(rows_per_file=10)
    assert get_file_mtimes(tmp_path) == compacted_mtimes


def test_committed_write_is_not_overwritten_by_concurrent_writer(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    target_path = tmp_path / "entry"
    with pytest.raises(FileExistsError), fs.appearing_at(
        str(target_path)
    ) as staging_path:
        fs.write_text(staging_path, "second")
        target_path.write_text("first")
    assert [path.read_text() for path in tmp_path.iterdir()] == ["first"]


def test_catalog_table_create_insert_update_and_truncate(spark, database):
    database.create("model", StructType.fromDDL(ITEMS))
    database.create_like("items", "model")
    database.create_view("names", f"SELECT name FROM {database.full_name('items')}")
    database.insert(
        "items", create_df(spark, "name double, id string", [(1.5, "a"), (None, "b")])
    )
    assert to_multiset(database.read("items")) == Counter([(2, "a"), (None, "b")])

    database.update(
        "items", col("id") == 2, {"id": lit(7), "name": col("id").cast("string")}
    )
    assert to_multiset(database.read("items")) == Counter([(7, "2"), (None, "b")])
    assert to_multiset(database.read("names")) == Counter([("2",), ("b",)])

    database.truncate("items")
    assert database.read("items").isEmpty() and database.read("items").columns == [
        "id",
        "name",
    ]


def test_swap_in_does_not_drop_table_without_a_replacement(spark, database):
    database.create_as("items", spark.range(3))
    for replacement in ("missing", "ITEMS"):
        with pytest.raises(ValueError, match="not another table"):
            database.swap_in(replacement, "items")
    assert database.read("items").count() == 3


def test_work_scope_cleans_up_only_its_own_resources(spark):
    def get_input_paths(df):
        return [Path.from_uri(uri) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3), "outside"))
    with work_scope(spark):
        scoped_paths = get_input_paths(materialize(spark.range(3), "inside"))
        database = Database.in_work_folder(spark, "inside")
    assert not spark.catalog.databaseExists(database.name)
    assert all(map(Path.exists, unscoped_paths)) and not any(
        map(Path.exists, scoped_paths)
    )


def test_cluster_session_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert get_checkpoint_root(session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert Path(get_checkpoint_root(session)).parent == tmp_path
    assert get_checkpoint_root(session) == checkpoint_dirs[1]


def test_rebuild_facts_overwrites_existing_catalog_tables(spark, database):
    rebuild_facts(database, rides(spark, ("2017-04-01", 9)))
    rebuild_facts(database, rides(spark, ("2018-04-01", 1), ("2018-04-02", 2)))
    assert to_multiset(database.read("yearly_rides")) == Counter([(2018, 2, 3, 2)])
