"""Ordered per-key window calculations that stay parallel under key skew.

A plain window would sort all of a key's rows in one task. Instead, each key is split into time
chunks. Per-chunk aggregates determine the state carried over from earlier chunks, which is
prepended to each chunk as one extra row. The chunks can then be processed independently.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_first,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
)

from spokehouse.functions.dates import time_bucket
from spokehouse.operators.groups import first_per_key, sum_by

SKEWED_KEY_MIN_ROWS = 100_000
MAX_SKEWED_KEYS = 10_000


def running_total(
    df: DataFrame, keys: Sequence[str], time_col: str, amount_col: str, chunk: timedelta
) -> DataFrame:
    """Return one row per key and timestamp with the inclusive ``running_total`` of ``amount_col``.

    All other columns are summed per key and timestamp. Timestamps must not be null.
    """
    chunk_id = time_bucket(time_col, chunk).alias("_chunk")
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_totals = sum_by(df.select(*keys, chunk_id, amount_col), [*keys, "_chunk"])
    carryover = chunk_totals.withColumn(
        amount_col, F.sum(amount_col).over(preceding_chunks)
    )
    running_window = Window.partitionBy(*keys, "_chunk").orderBy(
        asc_nulls_first(time_col)
    )
    return (
        sum_by(df, [*keys, time_col])
        .select("*", chunk_id)
        .unionByName(carryover, allowMissingColumns=True)
        .withColumn("running_total", F.sum(amount_col).over(running_window))
        .filter(isnotnull(time_col))
        .drop("_chunk")
    )


def find_skewed_keys(df: DataFrame, key: str, min_rows: int) -> list[Any]:
    """Return the keys with more than ``min_rows`` rows, limited to the ``MAX_SKEWED_KEYS`` largest.

    Any other key therefore has at most ``min_rows`` rows, or a ten-thousandth of all rows.
    """
    key_counts = df.groupBy(key).count().filter(col("count") > min_rows)
    return [row[key] for row in key_counts.orderBy(desc("count")).take(MAX_SKEWED_KEYS)]


def with_previous_value(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    chunk: timedelta = timedelta(hours=1),
    skew_threshold: int = SKEWED_KEY_MIN_ROWS,
) -> DataFrame:
    """Deduplicate rows and add the ``previous`` value of ``value_col`` within each key.

    Rows are ordered by time and then by their other columns, nulls last. Key and time must not
    be null. Only keys with more than ``skew_threshold`` rows are split into chunks; for all
    others, deduplication and the window share a single shuffle.
    """
    sort_columns = [
        time_col,
        *[name for name in df.columns if name not in (key, time_col)],
    ]

    def add_lag(subset: DataFrame, *partition_keys: str) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(
            *map(asc_nulls_last, sort_columns)
        )
        return subset.withColumn("previous", lag(value_col).over(window))

    is_skewed = col(key).isin(find_skewed_keys(df, key, skew_threshold))
    unskewed_result = add_lag(df.filter(~is_skewed).repartition(key).distinct(), key)

    skewed = df.filter(is_skewed).withColumn("_chunk", time_bucket(time_col, chunk))
    chunk_ends = first_per_key(
        skewed, [key, "_chunk"], list(map(desc_nulls_first, sort_columns))
    )
    next_chunk = lead("_chunk").over(Window.partitionBy(key).orderBy("_chunk"))
    carryover = chunk_ends.withColumns({"_chunk": next_chunk, "_inherited": lit(True)})
    chunks = skewed.distinct().unionByName(carryover, allowMissingColumns=True)
    skewed_result = add_lag(chunks, key, "_chunk").filter(isnull("_inherited"))
    return unskewed_result.union(skewed_result.drop("_chunk", "_inherited"))
