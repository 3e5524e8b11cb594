"""Approximate aggregations using mergeable sketches, whose size is independent of row count."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    isnotnull,
    spark_partition_id,
)

from spokehouse.sources.work import materialize_with_metrics

# Per-partition sketches are merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def frequent_items(
    df: DataFrame, item: Column, min_share: float, max_error: float
) -> DataFrame:
    """Return each ``item`` with a frequency of at least ``min_share``, and its count ``estimate``.

    Nulls are ignored. Estimates are off by less than ``max_error`` times the total count. There
    are no false negatives, and no item below ``min_share - max_error`` is reported.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    # A sketch that tracks k items overcounts by less than 3 / k of its rows, and only omits
    # items rarer than twice that. The combined error must stay within max_error.
    max_overcount = max_error / 3
    sketch_size = math.ceil(3 / max_overcount)
    sketches = (
        df.select(
            item.alias("item"), (spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .filter(isnotnull("item"))
        .groupBy("group")
        .agg(
            expr(f"approx_top_k(item, {sketch_size}, {sketch_size}) AS top"),
            count("*").alias("rows"),
        )
    )
    sketches, metrics = materialize_with_metrics(
        sketches, "sketches", rows=F.sum("rows")
    )
    return (
        sketches.select(inline("top"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimate"))
        .filter(
            col("estimate") >= (min_share - 2 * max_overcount) * (metrics["rows"] or 0)
        )
    )
