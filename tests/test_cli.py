"""Tests for the command-line interface."""

import pytest

from spokehouse import cli
from spokehouse.schemas import TRIPS
from spokehouse.sources.tracked import ChangeTrackedTable
from spokehouse.streaming.facts import AppendedFacts
from tests.awkward_tables import GOOD_LINE
from tests.support import records, rides


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_queries_are_listed_and_run_by_name(spark, run, small_dir, tmp_path):
    assert "deduplicate_trips" in run("list")
    run(
        "query",
        "deduplicate_trips",
        "--data",
        small_dir,
        "--output",
        tmp_path / "result",
    )
    copy_counts = [
        row.copies for row in spark.read.parquet(str(tmp_path / "result")).collect()
    ]
    assert sum(copy_counts) == len(records(small_dir, "trips"))


def test_autoload_ingests_and_aggregates_custom_csv_format(spark, run, tmp_path):
    (tmp_path / "stage").mkdir()
    (tmp_path / "stage" / "a.csv").write_bytes(
        f"rides\r\n{GOOD_LINE.replace(',', ';')}".encode()
    )
    path_args = "--stage", tmp_path / "stage", "--warehouse", tmp_path / "tables"
    run(
        "autoload",
        *path_args,
        "--delimiter",
        ";",
        "--line-end",
        "CRLF",
        "--header-lines",
        1,
    )
    assert "SUCCEEDED" in run("runs", *path_args, "--task", "T_RIDES_LOG")
    assert "ALREADY_LOADED" in run("refresh", *path_args)
    assert (
        spark.read.parquet(str(tmp_path / "tables" / "fact_rides"))
        .first()
        .number_of_rides
        == 1
    )


def test_append_facts_stream_aggregates_change_log(spark, run, tmp_path):
    ChangeTrackedTable(spark, str(tmp_path / "trips"), TRIPS).insert(
        rides(spark, ("2018-04-01", 5))
    )
    run(
        "stream",
        "append-facts",
        "--source",
        tmp_path / "trips",
        "--output",
        tmp_path / "facts",
    )
    assert (
        AppendedFacts(spark, str(tmp_path / "facts")).read().first().total_duration == 5
    )


def test_ad_hoc_sql(run, small_dir):
    output = run(
        "sql", "SELECT count(*) FROM trips", "--data", small_dir, "--role", "ANALYST"
    )
    assert f"{len(records(small_dir, 'trips'))}|" in output


def test_parameter_types_are_inferred_from_defaults(run, small_dir):
    output = run("query", "rider_age", "--data", small_dir, "--set", "today=3000-01-01")
    birth_year = next(
        filter(None, (trip["birth_year"] for trip in records(small_dir, "trips")))
    )
    assert f"{birth_year}|{3000 - birth_year}|" in output
    with pytest.raises(SystemExit, match="today"):
        run("query", "rider_age", "--data", small_dir, "--set", "day=3000-01-01")


def test_publish_persists_shares_to_output_directory(run, small_dir, tmp_path):
    run("publish", "--data", small_dir, "--output", tmp_path, "trips", "people_json")
    partitions = {path.name for path in tmp_path.glob("shared_with=*/*")}
    assert partitions and partitions <= {
        f"shared_table=RIDES.PUBLIC.{t}" for t in ("TRIPS", "PEOPLE_JSON")
    }
