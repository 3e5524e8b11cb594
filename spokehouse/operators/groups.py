"""Per-key aggregation and deduplication. Each function reduces groups map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from spokehouse.functions.columns import ColumnOrName, quoted


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum all non-key columns per key, preserving the column names."""
    totals = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*totals)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count their occurrences as ``copies``, pre-aggregating before the shuffle."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("copies"))


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle, so even a heavily skewed key
    shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def count_redelivered_rows(
    df: DataFrame, delivery_column: str, sent_at_column: str
) -> DataFrame:
    """Count redelivered rows (``rows_repeated``) per delivery and original delivery (``first_sent_in``).

    All other columns form a row's payload. Each row is compared only with the first delivery of
    its payload, and duplicates are pre-aggregated, so a very common row does not cause skew.
    """
    payload = struct(
        *[
            quoted(name)
            for name in df.columns
            if name not in (delivery_column, sent_at_column)
        ]
    )
    payload_counts = df.groupBy(payload.alias("_content"), delivery_column).agg(
        F.min(sent_at_column).alias("_sent_at"), count("*").alias("_copies")
    )
    first_delivery = F.min(struct("_sent_at", delivery_column)).over(
        Window.partitionBy("_content")
    )
    return (
        payload_counts.withColumn("first_sent_in", first_delivery[delivery_column])
        .filter(col("first_sent_in") != col(delivery_column))
        .groupBy(delivery_column, "first_sent_in")
        .agg(F.sum("_copies").alias("rows_repeated"))
    )
