"""Assign consecutive row numbers without shuffling all rows for a key into one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from spokehouse.llm.columns import scratch_name
from spokehouse.operators.joins import join_groups
from spokehouse.sources.work import materialize


def with_row_numbers(
    df: DataFrame, output_column: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add zero-based row numbers per key, sorted by ``order_by`` with ties broken arbitrarily.

    Range partitioning spreads even a skewed key or a heavily duplicated row across partitions. Rows
    are numbered within each partition, then offset by the row counts of the preceding partitions.
    The sorted rows are materialized first so that task retries cannot change the numbering.
    """
    input_partition_id, partition_id, row_id, min_row_id, row_count, offset = map(
        scratch_name, ["origin", "task", "place", "first", "count", "shift"]
    )
    sort_columns = [*keys, *order_by, input_partition_id]
    sorted_df = (
        df.withColumn(input_partition_id, spark_partition_id())
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {partition_id: spark_partition_id(), row_id: monotonically_increasing_id()}
        )
    )
    materialized_df = materialize(sorted_df.drop(input_partition_id), "sorted")
    partition_stats = materialized_df.groupBy(*keys, partition_id).agg(
        F.min(row_id).alias(min_row_id), count("*").alias(row_count)
    )
    preceding_count = F.sum(row_count).over(
        Window.partitionBy(*keys).orderBy(partition_id)
    ) - col(row_count)
    offsets = materialize(
        partition_stats.select(
            *keys, partition_id, (preceding_count - col(min_row_id)).alias(offset)
        ),
        "shifts",
    )
    joined_df = join_groups(materialized_df, offsets, [*keys, partition_id])
    return joined_df.withColumn(output_column, col(row_id) + col(offset)).drop(
        partition_id, row_id, offset
    )
