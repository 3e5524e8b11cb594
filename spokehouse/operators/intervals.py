"""Operations on half-open time intervals ``[start, end)``.

These avoid pairwise interval comparisons and never shuffle all of a key's intervals to one task.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
)

from spokehouse.functions.dates import (
    truncate_to_hour,
    micros_between,
    time_bucket,
    intervals_between,
)
from spokehouse.operators.sequences import running_total

_HOUR = timedelta(hours=1)
_MICROSECOND = timedelta(microseconds=1)


def merge_intervals(intervals: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's intervals into sessions, splitting on inactivity longer than ``gap``.

    A session has the earliest ``start`` and latest ``end``; other columns are summed.
    Intervals starting in the same ``gap``-wide time bucket always share a session, so they are
    merged before the shuffle. This bounds a key's rows by its time range rather than input size.
    """
    if gap <= timedelta(0):
        raise ValueError("the gap must be positive")
    sum_columns = [
        name for name in intervals.columns if name not in (key, "start", "end")
    ]

    def merge_by_group(df: DataFrame, group: Column) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in sum_columns]
        grouped = df.withColumn("_group", group).groupBy(key, "_group")
        return grouped.agg(
            F.min("start").alias("start"), F.max("end").alias("end"), *totals
        )

    window = Window.partitionBy(key).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = merge_by_group(intervals, time_bucket("start", gap))
    flagged = buckets.withColumn("_opens", col("start") > previous_max_end + lit(gap))
    return merge_by_group(flagged, count_if("_opens").over(window)).drop("_group")


def count_concurrent_at_starts(intervals: DataFrame, key: str) -> DataFrame:
    """Count each key's concurrent intervals (``running``) at every distinct ``start``."""
    events = intervals.selectExpr(
        key, "stack(2, start, 1, 1, end, -1, 0) AS (time, change, starts)"
    )
    concurrency = running_total(
        events, [key], "time", "change", chunk=timedelta(minutes=15)
    )
    at_starts = concurrency.filter(col("starts") > 0)
    return at_starts.select(key, "time", "running_total").toDF(key, "start", "running")


def sum_duration_per_hour(
    intervals: DataFrame, keys: Sequence[str], last_hour: Column
) -> DataFrame:
    """Sum interval durations (``micros``) per key and clock ``hour``, up to ``last_hour``.

    Intervals spanning the same hours are pre-aggregated, so only their sums are exploded by hour.
    """
    spans = intervals.withColumns(
        {
            "first": truncate_to_hour("start"),
            "last": truncate_to_hour(col("end") - lit(_MICROSECOND)),
        }
    )
    first_hour_micros = micros_between("start", least("end", col("first") + lit(_HOUR)))
    span_totals = spans.groupBy(*keys, "first", "last").agg(
        F.sum(first_hour_micros.cast("double")).alias("in_first"),
        F.sum(micros_between("last", "end").cast("double")).alias("in_last"),
        (count("*") * (_HOUR / _MICROSECOND)).alias("in_between"),
    )
    additional_hours = intervals_between("first", least("last", last_hour), _HOUR)
    hours = (
        span_totals.withColumn("further", additional_hours)
        .filter(col("further") >= 0)
        .withColumn("step", explode(sequence(lit(0), "further")))
        .withColumn("hour", col("first") + col("step") * lit(_HOUR))
    )
    micros = expr(
        "CASE hour WHEN first THEN in_first WHEN last THEN in_last ELSE in_between END"
    )
    return hours.groupBy(*keys, "hour").agg(F.sum(micros).alias("micros"))
