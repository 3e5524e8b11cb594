"""Tests for sequence and interval operators against pure-Python references on skewed data."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from spokehouse.functions.dates import timestamp_literal
from spokehouse.operators.intervals import (
    merge_intervals,
    count_concurrent_at_starts,
    sum_duration_per_hour,
)
from spokehouse.operators.sequences import (
    find_skewed_keys,
    running_total,
    with_previous_value,
)
from tests.support import at, to_multiset, create_df

START_TIME = at("2018-03-10T22:00")
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
EVENT_SCHEMA = "key string, time timestamp_ntz, value bigint"
INTERVAL_SCHEMA = "key string, start timestamp_ntz, end timestamp_ntz"


def generate_events(values):
    rng = random.Random(5)
    return [
        (
            rng.choice("aaaaaabc"),
            START_TIME + rng.randrange(900) * MINUTE,
            rng.choice(values),
        )
        for _ in range(500)
    ]


def generate_intervals():
    short_intervals = [
        (key, start, start + minutes * MINUTE)
        for key, start, minutes in generate_events([0.5, 1, 2])
    ]
    return [*short_intervals, ("b", START_TIME + HOUR, START_TIME + 5 * HOUR)]


@pytest.mark.parametrize("chunk", [MINUTE, HOUR, 1000 * HOUR])
def test_running_total_is_independent_of_chunk_size(spark, chunk):
    rows = generate_events([-2, 1, 5])
    expected = {
        (key, time, sum(v for k, t, v in rows if k == key and t <= time))
        for key, time, _ in rows
    }
    totals_df = running_total(
        create_df(spark, EVENT_SCHEMA, rows), ["key"], "time", "value", chunk
    )
    assert to_multiset(totals_df.drop("value")) == Counter(expected)


@pytest.mark.parametrize(("heavy_rows", "heavy"), [(0, "abc"), (200, "a"), (1000, "")])
def test_previous_value_is_independent_of_skew_threshold(spark, heavy_rows, heavy):
    rows = generate_events([None, 1, 2])
    sorted_rows = sorted(
        set(rows), key=lambda row: (row[0], row[1], row[2] is None, row[2])
    )
    expected = Counter(
        (*row, prev_row[2] if prev_row[0] == row[0] else None)
        for prev_row, row in zip([(None,), *sorted_rows], sorted_rows)
    )
    events_df = create_df(spark, EVENT_SCHEMA, rows)
    assert sorted(find_skewed_keys(events_df, "key", heavy_rows)) == list(heavy)
    assert (
        to_multiset(
            with_previous_value(
                events_df, "key", "time", "value", 7 * MINUTE, heavy_rows
            )
        )
        == expected
    )


@pytest.mark.parametrize("gap", [MINUTE / 2, MINUTE, 7 * MINUTE])
def test_intervals_are_merged_unless_max_gap_is_exceeded(spark, gap):
    expected = []
    for key, start, end in sorted(generate_intervals()):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            expected[-1] = key, expected[-1][1], max(expected[-1][2], end)
        else:
            expected.append((key, start, end))
    assert to_multiset(
        merge_intervals(
            create_df(spark, INTERVAL_SCHEMA, generate_intervals()), "key", gap
        )
    ) == Counter(expected)


def test_concurrency_count_treats_interval_end_as_exclusive(spark):
    rows = generate_intervals()
    expected = {
        (key, start, sum(k == key and s <= start < e for k, s, e in rows))
        for key, start, _ in rows
    }
    assert to_multiset(
        count_concurrent_at_starts(create_df(spark, INTERVAL_SCHEMA, rows), "key")
    ) == Counter(expected)


def test_duration_is_split_into_hourly_buckets_through_last_hour(spark):
    rows = [*generate_intervals(), ("c", START_TIME + MINUTE, at("9000-01-01"))]
    expected = Counter()
    hours = [START_TIME + n * HOUR for n in range(8)]
    for key, start, end in rows:
        for hour in hours:
            overlap = min(end, hour + HOUR) - max(start, hour)
            expected += {(key, hour): max(0, overlap / timedelta(microseconds=1))}
    result_df = sum_duration_per_hour(
        create_df(spark, INTERVAL_SCHEMA, rows), ["key"], timestamp_literal(hours[-1])
    )
    assert {(row.key, row.hour): row.micros for row in result_df.collect()} == expected
