"""Usage dashboard queries for warehouse activity and cost."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spokehouse.plans.parameters import TODAY
from spokehouse.reports import spending, statements
from spokehouse.sources.inputs import read_table
from spokehouse.streaming.rollup_tasks import LOG_TASK, ROLLUP_TASK

# The period start is inclusive and the end is exclusive.
PERIOD_START = date(2018, 6, 1)
PERIOD_END = date(2018, 7, 1)


def usage_dashboard_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    today: date = TODAY,
) -> DataFrame:
    """Return summary metrics: credits used and jobs run in the period, and billable storage."""
    return spending.dashboard_totals(
        read_table(spark, data_dir, "metering_history"),
        read_table(spark, data_dir, "query_history"),
        read_table(spark, data_dir, "storage_usage"),
        start,
        end,
        today,
    )


def credits_over_time(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Sum credits used per warehouse and day in the period."""
    return spending.credits_per_day(
        read_table(spark, data_dir, "metering_history"), start, end
    )


def credits_by_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` warehouses by cloud-services credits in the period."""
    metering = read_table(spark, data_dir, "metering_history")
    return spending.top_warehouses(metering, start, end, count)


def query_credit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each warehouse's credits to query types or to idle hours."""
    metering = read_table(spark, data_dir, "metering_history")
    return spending.credit_attribution(
        metering, read_table(spark, data_dir, "query_history")
    )


def time_by_query_type(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Return the period's mean execution time by query type and warehouse size, slowest first."""
    return statements.mean_time_by_type(
        read_table(spark, data_dir, "query_history"), start, end
    )


def approx_query_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 execution times by query type and warehouse size."""
    return statements.time_percentiles(
        read_table(spark, data_dir, "query_history"), (50, 95, 99)
    )


def slowest_queries(
    spark: SparkSession, data_dir: str, *, count: int = 25
) -> DataFrame:
    """Return the ``count`` slowest successful queries across the full query history."""
    return statements.slowest_statements(
        read_table(spark, data_dir, "query_history"), count
    )


def task_query_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queries issued by the rollup tasks, with warehouse name and size."""
    history = read_table(spark, data_dir, "query_history")
    return statements.filter_by_tasks(history, (ROLLUP_TASK, LOG_TASK))


def repeated_query_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum execution time by exact query text for queries that succeeded more than once."""
    return statements.repeated_statements(read_table(spark, data_dir, "query_history"))


def query_shape_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum execution time by query fingerprint, ignoring literals, comments, case and whitespace."""
    return statements.time_by_fingerprint(read_table(spark, data_dir, "query_history"))


def warehouse_running_periods(
    spark: SparkSession, data_dir: str, *, auto_suspend_s: int = 60
) -> DataFrame:
    """Return each warehouse's running periods for the given auto-suspend timeout."""
    history = read_table(spark, data_dir, "query_history")
    return statements.running_periods(history, timedelta(seconds=auto_suspend_s))


def auto_suspend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare resume count and uptime per warehouse with auto-suspend at 1, 3 and 6 minutes."""
    return statements.uptime_by_auto_suspend(
        read_table(spark, data_dir, "query_history"), (60, 180, 360)
    )


def warehouse_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent queries per warehouse and day."""
    return statements.peak_concurrency(read_table(spark, data_dir, "query_history"))
