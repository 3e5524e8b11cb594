"""Test that streaming jobs produce the same table regardless of batching or interruptions."""

import os
import random
import re
from collections import Counter
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from spokehouse.plans import streams_sql
from spokehouse.plans.streams import CREDIT_QUOTAS, stream_station_hourly_flow
from spokehouse.schemas import TABLES, TRIPS
from spokehouse.sources.inputs import read_table, stream_files
from spokehouse.sources.tracked import ChangeTrackedTable
from spokehouse.streaming.contacts import LatestContacts
from spokehouse.streaming.facts import AppendedFacts, MergedFacts
from spokehouse.streaming.quota_alerts import QuotaAlerts
from spokehouse.streaming.replica import Replica
from spokehouse.streaming.station_flow import StationFlow
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    at,
    to_multiset,
    create_df,
    interrupt_before_write,
    records,
    rides,
    written_plans,
)

JOBS = {
    "appended facts": (
        AppendedFacts,
        "trip_changes",
        streams_sql.APPEND_FACTS_PER_COMMIT,
    ),
    "merged facts": (
        MergedFacts,
        "trip_changes",
        streams_sql.STREAM_MERGE_MONTHLY_FACTS,
    ),
    "replica": (
        partial(Replica, schema=TRIPS),
        "trip_changes",
        streams_sql.STREAM_MERGE_CURRENT_TRIPS,
    ),
    "contacts": (LatestContacts, "people_json", streams_sql.STREAM_PEOPLE_UPSERT),
    "station flow": (StationFlow, "trips", streams_sql.STREAM_STATION_HOURLY_FLOW),
    "quota alerts": (
        partial(QuotaAlerts, quotas=CREDIT_QUOTAS),
        "metering_history",
        streams_sql.STREAM_CREDIT_QUOTA_ALERTS,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_shuffled_batches_with_a_failure_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    make_job, table, sql = JOBS[name]
    rows = records(awkward_dir, table)
    random.Random(1).shuffle(rows)
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def write_input_file(part):
        pq.write_table(
            create_arrow_table(TABLES[table], rows[part::4]),
            input_dir / f"{part}.parquet",
        )

    def restart_job():
        stream = stream_files(spark, str(input_dir), TABLES[table], files_per_batch=1)
        return make_job(spark, str(tmp_path / "job")).catch_up(stream)

    write_input_file(0)
    rows_after_first_batch = to_multiset(restart_job().read())
    write_input_file(1)
    assert interrupt_before_write(restart_job, at_write=1, error=OSError)
    assert (
        to_multiset(make_job(spark, str(tmp_path / "job")).read())
        == rows_after_first_batch
    )
    write_input_file(2)
    write_input_file(3)
    os.utime(input_dir / "3.parquet", (0, at("2018-01-01").timestamp()))
    assert_matches_sql(restart_job().read(), sql, awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_is_idempotent(spark, awkward_dir, tmp_path, name):
    make_job, table, sql = JOBS[name]
    rows = records(awkward_dir, table)
    job = make_job(spark, str(tmp_path))
    for batch_id in (1, 1, 2, 2):
        job.process(create_df(spark, TABLES[table], rows[batch_id - 1 :: 2]), batch_id)
    assert_matches_sql(job.read(), sql, awkward_dir)


def test_streams_from_multi_file_parquet_table(spark, small_dir, tmp_path):
    trips_df = read_table(spark, small_dir, "trips")
    trips_df.repartition(3).write.parquet(str(tmp_path / "trips.parquet"))
    flow_df = stream_station_hourly_flow(spark, str(tmp_path))
    assert_matches_sql(flow_df, streams_sql.STREAM_STATION_HOURLY_FLOW, small_dir)


def test_late_trip_rewrites_only_its_month_partition(spark, tmp_path):
    def create_departures(*times):
        return create_df(
            spark, TRIPS, [{"start_station_id": 1, "starttime": at(t)} for t in times]
        )

    job = StationFlow(spark, str(tmp_path))
    job.process(create_departures("2018-04-01", "2018-05-01", "2018-06-01"), 1)
    files_before = set(job.read().inputFiles())
    job.process(create_departures("2018-05-01T00:59"), 2)
    assert len(files_before & set(job.read().inputFiles())) == 2
    assert sorted(row.departures for row in job.read().collect()) == [1, 1, 2]


def test_late_charges_backdate_alert_and_refunds_retract_it(spark, tmp_path):
    job = QuotaAlerts(spark, str(tmp_path), [10])
    steps = [("2018-06-09", 10, [9]), ("2018-06-05", 10, [5]), ("2018-06-01", -15, [])]
    for batch_id, (day, credits, expected_alert_days) in enumerate(steps, 1):
        charge_df = create_df(
            spark, TABLES["metering_history"], [(at(day), "W", Decimal(credits))]
        )
        job.process(charge_df, batch_id)
        assert [
            row.reached_at.day for row in job.read().collect()
        ] == expected_alert_days


def test_rows_without_a_valid_id_are_quarantined(spark, tmp_path):
    # Synthetic test records.
    invalid_rows = [(None, None), ('{"id": 1', None), ('{"id": "x"}', at("2018-06-01"))]
    job = LatestContacts(spark, str(tmp_path))
    job.process(
        create_df(spark, TABLES["people_json"], [*invalid_rows, ('{"id": 1}', None)]), 1
    )
    assert to_multiset(job.quarantine.read().drop("batch")) == Counter(invalid_rows)
    assert [row.id for row in job.read().collect()] == [1]


def test_running_job_processes_new_commits(spark, tmp_path):
    table = ChangeTrackedTable(spark, str(tmp_path / "trips"), TRIPS)
    job = AppendedFacts(spark, str(tmp_path / "job"))
    query = job.start(table.log.read_stream(), every="100 milliseconds")
    try:
        for _ in range(2):
            table.insert(rides(spark, ("2018-04-01", 5)))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(to_multiset(job.read())) == [
        (commit, at("2018-04-01"), 1, 5, 5) for commit in (1, 2)
    ]


def test_sparse_upsert_shuffles_only_affected_keys(spark, tmp_path):
    def create_changes(ids_df, commit_seq):
        columns = (col("id") * 50, lit(commit_seq), lit("INSERT"), lit(commit_seq))
        return ids_df.select(*columns).toDF(
            "row_id", "commit_seq", "metadata_action", "version"
        )

    job = Replica(spark, str(tmp_path), StructType.fromDDL("version int"))
    job.process(create_changes(spark.range(200_000), 1), 1)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW replica AS {job.table.view_sql()}")
    with written_plans() as plans:
        job.process(create_changes(spark.range(0, 200_000, 10_000), 2), 2)

    for df in (job.read(), spark.table("replica")):
        assert dict(df.groupBy("version").count().collect()) == {1: 199_980, 2: 20}
    last_branch = plans[0].split("\n\n")[0].rpartition("\n      +- ")[2]
    assert re.findall(r"(\w+) (?:parquet +)?\(\d+\)", last_branch) == [
        "Project",
        "Filter",
        "Scan",
    ]


def test_backlog_is_drained_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("spokehouse.sources.inputs.BYTES_PER_BATCH", 1)
    table = ChangeTrackedTable(spark, str(tmp_path / "trips"), TRIPS)
    for duration in range(3):
        table.insert(rides(spark, ("2018-04-01", duration)).coalesce(1))
    job = AppendedFacts(spark, str(tmp_path / "job")).catch_up(table.log.read_stream())
    assert job.table.numbers() == [1, 2, 3] and job.read().count() == 3
