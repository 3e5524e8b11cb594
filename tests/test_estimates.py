"""Tests that approximate results stay within error bounds, even with sketches at capacity."""

import math
from collections import Counter, defaultdict

from pyspark.sql.functions import expr

from spokehouse.functions.dates import timestamp_literal
from spokehouse.operators.sketches import frequent_items
from spokehouse.plans import rides, stations, usage
from spokehouse.reports.statements import time_percentiles
from spokehouse.reports.stations import approx_bikes_per_month
from tests.support import at, to_multiset, records, count_rides_per_route


def test_approx_bike_counts_are_close_to_exact_counts(spark, data_dir):
    bike_ids = defaultdict(list)
    for trip in records(data_dir, "trips"):
        station_id = trip["start_station_id"]
        start_time = trip["starttime"]
        bike_id = trip["bikeid"]
        if None not in (station_id, start_time, bike_id):
            bike_ids[station_id, at(f"{start_time:%Y-%m}-01")].append(bike_id)
    rows = stations.approx_bikes_per_station_month(spark, data_dir).collect()
    assert len(rows) == len(bike_ids)
    for station_id, month, ride_count, estimate in rows:
        assert ride_count == len(bike_ids[station_id, month])
        assert abs(estimate - len(set(bike_ids[station_id, month]))) <= 2


def test_approx_bike_counts_are_within_five_percent_at_high_cardinality(spark):
    trips_df = spark.range(2_000_000).selectExpr(
        "id % 20 AS start_station_id", "id % 1000000 AS bikeid"
    )
    rows = approx_bikes_per_month(
        trips_df.withColumn("starttime", timestamp_literal("2018-06-01"))
    ).collect()
    assert len(rows) == 20 and all(
        abs(row.approx_bikes - 50_000) <= 2_500 for row in rows
    )


def assert_close_in_rank(estimates, sorted_values):
    size = len(sorted_values)
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        min_rank = max(1, math.floor((quantile - 0.002) * size))
        assert (
            estimate
            in sorted_values[min_rank - 1 : math.ceil((quantile + 0.002) * size)]
        )


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    execution_times = defaultdict(list)
    for row in records(data_dir, "query_history"):
        if row["execution_time"] is not None:
            execution_times[row["query_type"], row["warehouse_size"]].append(
                row["execution_time"]
            )
    rows = usage.approx_query_time_percentiles(spark, data_dir).collect()
    assert len(rows) == len(execution_times)
    for row in rows:
        assert row.statements == len(execution_times[row[:2]])
        assert_close_in_rank(row[3:], sorted(execution_times[row[:2]]))


def test_approx_percentiles_of_large_group_merge_across_partitions(spark):
    statements_df = spark.range(1_000_003, numPartitions=40).selectExpr(
        "'SELECT' AS query_type",
        "'SMALL' AS warehouse_size",
        "id * 7919 % 1000003 AS execution_time",
    )
    assert_close_in_rank(
        time_percentiles(statements_df, (50, 95, 99)).first()[3:], range(1_000_003)
    )


def assert_frequency_estimates(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        item for item, n in exact_counts.items() if n * 1000 >= total
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert (
            exact_counts[item] >= 0.0008 * total
            and abs(estimate - exact_counts[item]) <= 0.0002 * total
        )


def test_frequent_routes(spark, data_dir):
    rows = stations.approx_frequent_routes(spark, data_dir).collect()
    assert_frequency_estimates(
        {row[:2]: row.approx_rides for row in rows}, count_rides_per_route(data_dir)
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_col = expr("""CASE WHEN n < 200000 THEN 0 WHEN n < 260000 THEN 1 + n % 100
                WHEN n < 307000 THEN 101 + n % 100 ELSE n END""")
    df = spark.range(600_000, numPartitions=5).selectExpr("id * 7919 % 600000 AS n")
    exact_counts = Counter(dict(df.groupBy(item_col).count().collect()))
    estimates = dict(frequent_items(df, item_col, 0.001, 0.0002).collect())
    assert len(estimates) == 101
    assert_frequency_estimates(estimates, exact_counts)


def test_preview_returns_up_to_100_source_rows(spark, data_dir):
    source_rows = Counter(tuple(trip.values()) for trip in records(data_dir, "trips"))
    preview_rows = to_multiset(rides.preview_trips(spark, data_dir))
    assert (
        preview_rows.total() == min(100, source_rows.total())
        and preview_rows <= source_rows
    )
