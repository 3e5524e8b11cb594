"""Reports on query history. Execution times are in milliseconds."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    lead,
    least,
    lit,
    max_by,
    percentile_approx,
    struct,
)

from spokehouse.functions.columns import all_not_null
from spokehouse.functions.dates import (
    TimestampLike,
    date_of,
    truncate_to_day,
    in_period,
    micros_between,
)
from spokehouse.functions.sql_text import normalize_sql
from spokehouse.operators.intervals import merge_intervals, count_concurrent_at_starts

_MS_PER_SECOND = 1_000
_MS_PER_MINUTE = 60_000
_MICROS_PER_SECOND = 1_000_000

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000


def _succeeded() -> Column:
    return col("execution_status") == "SUCCESS"


def mean_time_by_type(
    statements: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return mean execution seconds by query type and warehouse size in a period, slowest first."""
    return (
        statements.filter(in_period("start_time", start, end))
        .groupBy("query_type", "warehouse_size")
        .agg((avg("execution_time") / _MS_PER_SECOND).alias("average_execution_time"))
        .orderBy(desc_nulls_last("average_execution_time"))
    )


def time_percentiles(statements: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return approximate execution time percentiles by query type and warehouse size."""
    quantiles = [percent / 100 for percent in percents]
    estimates = percentile_approx("execution_time", quantiles, _PERCENTILE_ACCURACY)
    return (
        statements.filter(all_not_null("execution_time"))
        .groupBy("query_type", "warehouse_size")
        .agg(
            count("*").alias("statements"),
            *[
                estimates[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(percents)
            ],
        )
    )


def slowest_statements(statements: DataFrame, limit: int) -> DataFrame:
    """Return the slowest successful statements with their execution time in minutes."""
    minutes = col("execution_time") / _MS_PER_MINUTE
    return (
        statements.filter(_succeeded())
        .orderBy(desc_nulls_last("execution_time"), "query_id")
        .limit(limit)
        .select("query_id", "query_text", minutes.alias("exec_time"))
    )


def filter_by_tasks(statements: DataFrame, task_names: Sequence[str]) -> DataFrame:
    """Return statements submitted by the given scheduled tasks, with warehouse name and size."""
    return statements.filter(col("task_name").isin(list(task_names))).select(
        "query_id",
        "task_name",
        "warehouse_name",
        "warehouse_size",
        "execution_status",
        "start_time",
        "execution_time",
    )


def _run_aggregates() -> list[Column]:
    return [
        count("*").alias("runs"),
        (F.sum("execution_time") / _MS_PER_MINUTE).alias("total_minutes"),
        F.min("start_time").alias("first_run"),
        F.max("start_time").alias("last_run"),
    ]


def repeated_statements(statements: DataFrame) -> DataFrame:
    """Return run count and total minutes per exact query text that succeeded more than once."""
    successful_df = statements.filter(_succeeded() & all_not_null("query_text"))
    return (
        successful_df.groupBy("query_text")
        .agg(*_run_aggregates())
        .filter(col("runs") > 1)
    )


def time_by_fingerprint(statements: DataFrame) -> DataFrame:
    """Return run count and total minutes per query fingerprint, regardless of status.

    Runs are pre-aggregated by exact query text, so each distinct text is normalized only once.
    """
    text_stats_df = (
        statements.filter(all_not_null("query_text"))
        .groupBy("query_text")
        .agg(*_run_aggregates())
    )
    return text_stats_df.groupBy(normalize_sql("query_text").alias("query_shape")).agg(
        F.sum("runs").alias("runs"),
        count("*").alias("distinct_texts"),
        F.sum("total_minutes").alias("total_minutes"),
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
    )


def running_intervals(statements: DataFrame) -> DataFrame:
    """Return statements with a warehouse and positive runtime, adding ``start`` and ``end``."""
    executed_df = statements.filter(
        all_not_null("warehouse_name") & (col("execution_time") > 0)
    )
    end = col("start_time") + col("execution_time") * lit(timedelta(milliseconds=1))
    return executed_df.withColumns({"start": col("start_time"), "end": end})


def running_periods(statements: DataFrame, auto_suspend: timedelta) -> DataFrame:
    """Return each warehouse's uptime periods for the given auto-suspend idle timeout."""
    intervals = running_intervals(statements).selectExpr(
        "warehouse_name",
        "start",
        "end",
        "1 AS statements",
        "execution_time AS execution_ms",
    )
    periods = merge_intervals(intervals, "warehouse_name", auto_suspend)
    return periods.withColumnsRenamed({"start": "period_start", "end": "period_end"})


def uptime_by_auto_suspend(
    statements: DataFrame, auto_suspend_seconds: Sequence[int]
) -> DataFrame:
    """Return the resume count and uptime for each warehouse and auto-suspend timeout.

    Uptime periods are computed once, using the shortest timeout. Longer timeouts only merge
    those periods across more of the idle gaps.
    """
    periods = running_periods(statements, timedelta(seconds=min(auto_suspend_seconds)))
    next_start = lead("period_start").over(
        Window.partitionBy("warehouse_name").orderBy("period_start")
    )
    idle_micros = col("pause")
    timeout_micros = col("auto_suspend_s").cast("bigint") * _MICROS_PER_SECOND
    uptime_micros = micros_between("period_start", "period_end") + least(
        idle_micros, timeout_micros
    )
    return (
        periods.withColumn("pause", micros_between("period_end", next_start))
        .withColumn("auto_suspend_s", explode(lit(list(auto_suspend_seconds))))
        .groupBy("warehouse_name", "auto_suspend_s")
        .agg(
            count_if(idle_micros.isNull() | (idle_micros > timeout_micros)).alias(
                "resumes"
            ),
            (F.sum(uptime_micros) / _MICROS_PER_SECOND).alias("awake_seconds"),
        )
    )


def peak_concurrency(statements: DataFrame) -> DataFrame:
    """Return peak statement concurrency per warehouse and day, and when it was first reached."""
    highest_then_earliest = struct("running", truncate_to_day("start") - col("start"))
    return (
        count_concurrent_at_starts(running_intervals(statements), "warehouse_name")
        .groupBy("warehouse_name", date_of("start").alias("usage_date"))
        .agg(
            F.max("running").alias("peak_running"),
            max_by("start", highest_then_earliest).alias("peak_at"),
        )
    )
