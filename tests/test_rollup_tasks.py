"""Tests for change stream consumption and the chained rollup and log tasks."""

from collections import Counter
from itertools import count

import pytest

from spokehouse.reports.ride_facts import monthly_facts
from spokehouse.schemas import TRIPS
from spokehouse.sources.batches import Journal
from spokehouse.sources.tracked import ChangeTrackedTable
from spokehouse.streaming.change_stream import ChangeStream
from spokehouse.streaming.rollup_tasks import LOG_TASK, ROLLUP_TASK, RollupTasks
from tests.support import at, to_multiset, interrupt_before_write, rides

APRIL, MAY = "2018-04-01", "2018-05-01"


def open_rollup_pipeline(spark, base_dir, **options):
    table = ChangeTrackedTable(spark, f"{base_dir}/trips", TRIPS)
    stream = ChangeStream(table.log, f"{base_dir}/position")
    return table, stream, RollupTasks(stream, str(base_dir), **options)


def collect_fact_ride_counts(tasks):
    fact_rows = tasks.facts.read().collect()
    return sorted((str(row.month.date()), row.number_of_rides) for row in fact_rows)


def test_stored_mean_duration_is_rounded_twice(spark):
    durations = [10] * 101 + [11] * 99
    facts_df = monthly_facts(
        rides(spark, *[(APRIL, duration) for duration in durations], (MAY, None))
    )
    assert to_multiset(facts_df) == Counter(
        [(at(APRIL), 200, 2099, 11), (at(MAY), 1, None, None)]
    )


def test_read_does_not_advance_offset_and_consume_is_idempotent(spark, tmp_path):
    table, stream, tasks = open_rollup_pipeline(spark, tmp_path)
    table.insert(rides(spark))
    assert not stream.has_data()
    table.insert(rides(spark, (APRIL, 1), (APRIL, 2)))
    assert stream.pending().count() == stream.pending_rows() == 2

    assert stream.consume(tasks.facts, monthly_facts) == (2, 1)
    assert stream.consume(tasks.facts, monthly_facts) is None
    assert stream.pending().isEmpty()
    assert collect_fact_ride_counts(tasks) == [(APRIL, 2)]


def test_streams_track_independent_offsets(spark, tmp_path):
    table, stream, tasks = open_rollup_pipeline(spark, tmp_path)
    table.insert(rides(spark, (APRIL, 1)))
    stream_from_latest = ChangeStream(table.log, str(tmp_path / "later"))
    stream_from_start = ChangeStream(
        table.log, str(tmp_path / "whole"), from_start=True
    )
    table.insert(rides(spark, (MAY, 1)))
    tasks.run()
    assert [
        s.pending_rows() for s in (stream, stream_from_latest, stream_from_start)
    ] == [0, 1, 2]


def test_consume_is_atomic_when_interrupted(spark, tmp_path):
    table, stream, tasks = open_rollup_pipeline(spark, tmp_path)
    for write_no in (1, 2, 3):
        table.insert(rides(spark, (APRIL, 1)))
        assert interrupt_before_write(
            lambda: stream.consume(tasks.facts, monthly_facts), write_no
        )
        assert (
            stream.pending_rows() + sum(n for _, n in collect_fact_ride_counts(tasks))
            == write_no
        )


def test_late_arriving_rides_append_fact_row_without_lowering_max_loaded_month(
    spark, tmp_path
):
    table, _, tasks = open_rollup_pipeline(spark, tmp_path)
    for month in (APRIL, MAY, None, APRIL):
        if month:
            table.insert(rides(spark, (month, 1)))
        assert tasks.run() == ("SUCCEEDED" if month else "SKIPPED")
    assert collect_fact_ride_counts(tasks) == [(APRIL, 1), (APRIL, 1), (MAY, 1)]
    log_df = tasks.load_log.read().select("run_no", "max_loaded_month", "fact_rows")
    assert sorted(to_multiset(log_df)) == [
        (1, at(APRIL), 1),
        (2, at(MAY), 2),
        (4, at(MAY), 3),
    ]


def test_failed_run_is_recorded_and_next_run_processes_backlog(spark, tmp_path):
    table, _, tasks = open_rollup_pipeline(spark, tmp_path)
    failing_tasks = open_rollup_pipeline(
        spark, tmp_path, rollup=lambda changes_df: 1 / 0
    )[2]
    table.insert(rides(spark, (APRIL, 1)))
    with pytest.raises(ZeroDivisionError):
        failing_tasks.run()
    assert collect_fact_ride_counts(tasks) == []
    table.insert(rides(spark, (MAY, 1)))
    tasks.run()

    assert [tuple(row)[:5] for row in tasks.history().collect()] == [
        (LOG_TASK, 2, "SUCCEEDED", 0, 1),
        (ROLLUP_TASK, 2, "SUCCEEDED", 2, 2),
        (ROLLUP_TASK, 1, "FAILED", 0, 0),
    ]
    assert tasks.history(LOG_TASK).count() == 1
    assert tasks.history(newest=2).collect() == tasks.history().collect()[:2]


def test_reopened_journal_returns_latest_entry(spark, tmp_path):
    for number in range(1, 20):
        Journal(spark, str(tmp_path)).add(number=number)
        assert Journal(spark, str(tmp_path)).latest() == {"number": number}


def test_tasks_write_exactly_once_despite_storage_error_at_any_write(spark, tmp_path):
    for write_no in count(1):
        table, _, tasks = open_rollup_pipeline(spark, tmp_path / str(write_no))
        table.insert(rides(spark, (APRIL, 1)))
        if not interrupt_before_write(tasks.run, write_no, error=OSError):
            break
        tasks = open_rollup_pipeline(spark, tmp_path / str(write_no))[2]
        assert tasks.run() == "SUCCEEDED"
        assert collect_fact_ride_counts(tasks) == [(APRIL, 1)]
        assert tasks.load_log.read().count() == 1
    assert write_no > 4


def test_truncating_targets_preserves_stream_offset(spark, tmp_path):
    table, _, tasks = open_rollup_pipeline(spark, tmp_path)
    table.insert(rides(spark, (APRIL, 1)))
    tasks.run()
    tasks.truncate()
    table.insert(rides(spark, (MAY, 1)))
    tasks.run()
    assert collect_fact_ride_counts(tasks) == [(MAY, 1)]
    assert tasks.load_log.read().count() == 1
