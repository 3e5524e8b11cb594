"""Tests for file staging, exactly-once loading and the warehouse refresh built on them.

All file contents are synthetic.
"""

import gzip
from collections import Counter
from itertools import count, product

import pytest
from pyspark.sql.types import StructType

from spokehouse.schemas import TRIPS
from spokehouse.sources.csv_format import CsvFormat
from spokehouse.sources.stage import Stage, with_line_numbers
from spokehouse.streaming.autoload import Autoload
from spokehouse.warehouse import Warehouse, create_trip_loader
from tests.awkward_tables import GOOD_LINE
from tests.support import (
    at,
    to_multiset,
    get_file_mtimes,
    create_df,
    interrupt_before_write,
    settings,
)

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


@pytest.fixture
def stage_dir(tmp_path):
    directory = tmp_path / "the stage"
    directory.mkdir()
    return directory


def write_staged_file(stage_dir, file_name, *lines):
    (stage_dir / file_name).write_text("".join(f"{line}\n" for line in lines))


def make_loader(spark, stage_dir, name="warehouse"):
    return create_trip_loader(
        Stage(spark, str(stage_dir)), str(stage_dir.parent / name)
    )


def make_loader_with_header(spark, stage_dir, header_lines):
    csv_format = CsvFormat(TRIPS, header_lines=header_lines)
    return Warehouse(
        spark, str(stage_dir), str(stage_dir.parent / "tables"), csv_format
    ).loader


def rows_per_file(loader):
    return Counter(row.file_name for row in loader.table.read().collect())


def get_file_statuses(loader, run_no):
    return {
        row.file_name: row.status
        for row in loader.history().collect()
        if row.run_no == run_no
    }


def test_put_writes_lines_in_order(spark, stage_dir):
    lines_df = create_df(
        spark, LINE_SCHEMA, [("a.csv", 10, "é"), ("a.csv", 2, ""), ("a.csv", 1, "x")]
    )
    Stage(spark, str(stage_dir)).put(lines_df)
    assert [path.read_bytes() for path in stage_dir.rglob("*.txt")] == [
        "x\n\né\n".encode()
    ]


def test_put_does_not_split_large_file(spark, stage_dir):
    lines_df = spark.range(1, 250_002).selectExpr(
        "'a' AS file_name", "id AS line_no", "'é' || id"
    )
    Stage(spark, str(stage_dir)).put(
        lines_df.toDF(*StructType.fromDDL(LINE_SCHEMA).names).repartition(5)
    )
    expected = "".join(f"é{number}\n" for number in range(1, 250_002)).encode()
    assert [path.read_bytes() for path in stage_dir.rglob("*.txt")] == [expected]


@pytest.mark.parametrize("entry_point", [Warehouse.refresh, Warehouse.follow])
def test_headers_are_skipped_by_count_and_bad_lines_quarantined(
    spark, stage_dir, entry_point
):
    files = {
        "good.csv": ["anything", GOOD_LINE, *[GOOD_LINE] * 40],
        "bad.csv": ["", "", *[GOOD_LINE] * 30, "anything", GOOD_LINE],
        "short.csv": ["only a header"],
    }
    for name, lines in files.items():
        (stage_dir / name).write_bytes("\r\n".join(lines).encode())
    csv_format = CsvFormat(TRIPS, line_end="\r\n", header_lines=2)
    warehouse = Warehouse(
        spark, str(stage_dir), str(stage_dir.parent / "tables"), csv_format
    )
    # Use small input partitions so each of the longer files is read by several tasks.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        entry_point(warehouse)
    assert rows_per_file(warehouse.loader) == {"good.csv": 40}
    assert warehouse.loader.quarantine.read().collect() == [
        ("bad.csv", 33, "anything", "FIELD_COUNT", None, 1)
    ]


def test_only_files_that_need_line_numbers_are_copied(spark, stage_dir, monkeypatch):
    write_staged_file(stage_dir, "plain.csv", "title", "", GOOD_LINE, GOOD_LINE)
    write_staged_file(stage_dir, "record_on_top.csv", "title", GOOD_LINE, GOOD_LINE)
    write_staged_file(stage_dir, "bad.csv", "title", "names", GOOD_LINE, "title")
    loader = make_loader_with_header(spark, stage_dir, 2)
    copied_line_counts = Counter()

    def spy_with_line_numbers(lines_df):
        copied_line_counts.update(
            row.file_name for row in lines_df.select(loader.stage.file_name()).collect()
        )
        return with_line_numbers(lines_df)

    monkeypatch.setattr(
        "spokehouse.sources.csv_loader.with_line_numbers", spy_with_line_numbers
    )
    loader.load()
    assert rows_per_file(loader) == {"plain.csv": 2, "record_on_top.csv": 1}
    assert copied_line_counts == {"record_on_top.csv": 3, "bad.csv": 4}


@pytest.mark.parametrize(
    ("header_lines", "block_bytes"), [(1, "128m"), (2, "128m"), (3, "200")]
)
def test_handles_empty_malformed_and_duplicate_lines_in_header_and_body(
    spark, stage_dir, header_lines, block_bytes
):
    malformed_line = "broken " * 30
    line_variants = [GOOD_LINE, "", malformed_line]
    file_contents = [
        lines for length in (1, 4) for lines in product(line_variants, repeat=length)
    ]
    expected_history = Counter()
    row_counts = Counter()
    expected_quarantine = Counter()
    for file_index, lines in enumerate(file_contents):
        name, body_lines = f"{file_index}.csv", list(enumerate(lines, 1))[header_lines:]
        write_staged_file(stage_dir, name, *lines)
        valid_count = sum(line == GOOD_LINE for _, line in body_lines)
        errors = [
            (name, line_no, line)
            for line_no, line in body_lines
            if line == malformed_line
        ]
        row_counts[name] = 0 if errors else valid_count
        expected_history[
            name,
            "LOAD_FAILED" if errors else "LOADED",
            valid_count + len(errors),
            row_counts[name],
            len(errors),
        ] += 1
        expected_quarantine.update(errors)
    write_staged_file(stage_dir, "empty.csv")

    loader = make_loader_with_header(spark, stage_dir, header_lines)
    # With large input partitions a task reads many files; with small ones a header spans several tasks.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        loader.load()
    assert to_multiset(loader.history().drop("file_path", "run_no")) == expected_history
    assert rows_per_file(loader) == row_counts
    assert (
        to_multiset(
            loader.quarantine.read().select("file_name", "line_no", "line_text")
        )
        == expected_quarantine
    )


@pytest.mark.parametrize("write", [2, 3])
def test_headers_are_skipped_in_later_runs_and_after_interruption(
    spark, stage_dir, write
):
    loader = make_loader_with_header(spark, stage_dir, 1)
    loader.load()
    (stage_dir / "a.csv.gz").write_bytes(
        gzip.compress(f"\ufefftitle\n{GOOD_LINE}\n".encode())
    )
    write_staged_file(stage_dir, "b.csv", GOOD_LINE, GOOD_LINE, GOOD_LINE)
    write_staged_file(stage_dir, "c.csv", "title", "title")
    assert interrupt_before_write(loader.load, write)
    loader = make_loader_with_header(spark, stage_dir, 1)
    loader.load()
    write_staged_file(stage_dir, "c.csv", "title", GOOD_LINE)
    loader.load()
    assert rows_per_file(loader) == {"a.csv.gz": 1, "b.csv": 2, "c.csv": 1}
    assert loader.quarantine.read().collect() == [
        ("c.csv", 2, "title", "FIELD_COUNT", None, 2)
    ]


def test_load_history_summary_retains_files_removed_from_stage(
    spark, stage_dir, monkeypatch
):
    monkeypatch.setattr("spokehouse.sources.csv_loader.RUNS_PER_SUMMARY", 2)
    loader = make_loader(spark, stage_dir)
    for name in "abcda":
        write_staged_file(stage_dir, name, GOOD_LINE)
        loader.load()
        (stage_dir / name).unlink()
    assert rows_per_file(loader) == dict.fromkeys("abcd", 1)


def test_put_does_not_overwrite_existing_file(spark, stage_dir):
    stage = Stage(spark, str(stage_dir))
    stage.put(create_df(spark, LINE_SCHEMA, [("a", 1, "first")]))
    stage.put(create_df(spark, LINE_SCHEMA, [("a", 1, "second"), ("b", 1, "new")]))
    assert dict(
        stage.read_lines().select(stage.file_name(), "line_text").collect()
    ) == {
        "a": "first",
        "b": "new",
    }


def test_externally_staged_files_are_named_by_relative_path_and_support_gzip(
    spark, stage_dir
):
    (stage_dir / "north").mkdir()
    names = ["a b+%41.csv", "north/a b+%41.csv"]
    for name in [*names, "_SUCCESS", ".partial"]:
        write_staged_file(stage_dir, name, GOOD_LINE)
    (stage_dir / "c.csv.gz").write_bytes(gzip.compress(f"{GOOD_LINE}\n".encode()))
    loader = make_loader(spark, stage_dir)
    loader.load()
    assert rows_per_file(loader) == dict.fromkeys([*names, "c.csv.gz"], 1)


def test_reruns_skip_loaded_files_and_retry_rejected_ones(spark, stage_dir):
    write_staged_file(stage_dir, "good.csv", GOOD_LINE, GOOD_LINE)
    write_staged_file(stage_dir, "bad.csv", GOOD_LINE, "broken")
    loader = make_loader(spark, stage_dir)
    assert get_file_statuses(loader, loader.load()) == {
        "good.csv": "LOADED",
        "bad.csv": "LOAD_FAILED",
    }

    write_staged_file(stage_dir, "bad.csv", GOOD_LINE)
    loader = make_loader(spark, stage_dir)
    assert get_file_statuses(loader, loader.load()) == {
        "good.csv": "ALREADY_LOADED",
        "bad.csv": "LOADED",
    }
    loader.load()
    assert rows_per_file(loader) == {"good.csv": 2, "bad.csv": 1}


def test_loaded_files_are_not_reopened(spark, stage_dir):
    gzip_path = stage_dir / "a.csv.gz"
    gzip_path.write_bytes(gzip.compress(f"{GOOD_LINE}\n".encode()))
    loader = make_loader(spark, stage_dir)
    loader.load()
    gzip_path.write_bytes(b"opening this would fail")
    write_staged_file(stage_dir, "b.csv", GOOD_LINE)
    loader.load()
    assert rows_per_file(loader) == {"a.csv.gz": 1, "b.csv": 1}


def test_streaming_and_batch_runs_share_load_history(spark, stage_dir, tmp_path):
    loader = make_loader(spark, stage_dir)

    def run_stream():
        Autoload(loader, str(tmp_path / "job")).catch_up(loader.stream_lines())

    write_staged_file(stage_dir, "a.csv", GOOD_LINE)
    loader.load()
    write_staged_file(stage_dir, "b.csv", GOOD_LINE, GOOD_LINE)
    write_staged_file(stage_dir, "bad.csv", GOOD_LINE, "broken")
    assert interrupt_before_write(run_stream, at_write=2, error=OSError)
    write_staged_file(stage_dir, "c.csv", GOOD_LINE)
    run_stream()
    run_stream()
    assert rows_per_file(loader) == {"a.csv": 1, "b.csv": 2, "c.csv": 1}
    assert get_file_statuses(loader, 2) == {"b.csv": "LOADED", "bad.csv": "LOAD_FAILED"}


def test_refresh_recovers_from_crash_at_any_write(spark, stage_dir, tmp_path):
    write_staged_file(stage_dir, "a.csv", GOOD_LINE, GOOD_LINE)
    march = at("2018-03-01")
    for write_no in count(1):
        paths = str(stage_dir), str(tmp_path / f"warehouse{write_no}")
        if not interrupt_before_write(Warehouse(spark, *paths).refresh, write_no):
            break
        warehouse = Warehouse(spark, *paths)
        warehouse.refresh()
        assert rows_per_file(warehouse.loader) == {"a.csv": 2}
        assert to_multiset(warehouse.facts()) == Counter([(march, 2, 120, 60, march)])
        assert warehouse.tasks.load_log.read().count() == 1
    assert write_no > 6


def test_streaming_pipeline_recovers_from_failure_at_any_write(
    spark, stage_dir, tmp_path
):
    write_staged_file(stage_dir, "a.csv", GOOD_LINE, GOOD_LINE)
    for write_no in count(1):
        warehouse_dir = tmp_path / f"warehouse{write_no}"
        if not interrupt_before_write(
            Warehouse(spark, str(stage_dir), str(warehouse_dir)).follow,
            write_no,
            OSError,
        ):
            break
        warehouse = Warehouse(spark, str(stage_dir), str(warehouse_dir))
        warehouse.follow()
        assert [row.number_of_rides for row in warehouse.facts().collect()] == [2]
        assert warehouse.tasks.load_log.read().count() == 1
        assert (
            sum(row.rows_consumed for row in warehouse.tasks.history().collect()) == 2
        )
    assert write_no > 6

    mtimes_before = get_file_mtimes(warehouse_dir)
    Warehouse(spark, str(stage_dir), str(warehouse_dir)).follow()
    assert get_file_mtimes(warehouse_dir) == mtimes_before
