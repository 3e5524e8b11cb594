"""Tests that join helpers return the same rows for every join strategy and split skewed keys."""

from collections import Counter

import pytest
from pyspark.sql.functions import count

from spokehouse.operators import joins
from tests.support import to_multiset, get_physical_plan


@pytest.fixture
def no_small_tables(spark):
    """Disable auto-broadcast and lower AQE skew thresholds so test data is planned like a large table."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    ("max_keys", "max_bytes", "step"),
    [(10, 0, "Filter"), (1, 10_000, "BroadcastHashJoin"), (1, 100, "SortMergeJoin")],
)
def test_semi_and_anti_joins_return_same_rows_for_every_strategy(
    spark, no_small_tables, monkeypatch, max_keys, max_bytes, step
):
    monkeypatch.setattr(joins, "MAX_KEYS_IN_FILTER", max_keys)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    df, keys_df = spark.range(4), spark.range(2, 6)
    for filter_fn, expected in (
        (joins.with_keys, [(2,), (3,)]),
        (joins.without_keys, [(0,), (1,)]),
    ):
        result_df = filter_fn(df, keys_df, "id")
        assert step in get_physical_plan(result_df) and to_multiset(
            result_df
        ) == Counter(expected)


def test_skewed_null_key_is_matched_using_skew_join(spark, no_small_tables):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, NULL) AS key"
    )
    joined_df = joins.join_groups(
        df, df.groupBy("key").agg(count("*").alias("size")), ["key"]
    )
    assert Counter(row.size for row in joined_df.collect()) == {
        1: 2_000,
        18_000: 18_000,
    }
    assert "skew=true" in get_physical_plan(joined_df)
