"""Warehouse cost reports for metered credits and storage usage."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    date_sub,
    desc_nulls_last,
    explode,
    isnull,
    lit,
    min_by,
)

from spokehouse.functions.columns import all_not_null
from spokehouse.functions.dates import (
    TimestampLike,
    date_of,
    truncate_to_hour,
    in_period,
    truncate_to_month,
)
from spokehouse.operators.groups import sum_by
from spokehouse.operators.intervals import sum_duration_per_hour
from spokehouse.operators.sequences import running_total
from spokehouse.reports.statements import running_intervals


def dashboard_totals(
    metering: DataFrame,
    query_history: DataFrame,
    storage: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    today: date,
) -> DataFrame:
    """Return one row with the period's credits and query count, and yesterday's billable GiB."""
    period_filter = in_period("start_time", start, end)
    billable_bytes = (
        col("storage_bytes").cast("double") + col("stage_bytes") + col("failsafe_bytes")
    )
    yesterday_storage = storage.filter(col("usage_date") == date_sub(lit(today), 1))
    metrics = {
        "credits_used": metering.filter(period_filter).agg(F.sum("credits_used")),
        "number_of_jobs": query_history.filter(period_filter).agg(F.count("*")),
        "billable_gib": yesterday_storage.agg(
            avg(billable_bytes) / F.pow(lit(1024), 3)
        ),
    }
    one_row = metering.sparkSession.range(1, numPartitions=1)
    return one_row.select(
        [metric.scalar().alias(name) for name, metric in metrics.items()]
    )


def credits_per_day(
    metering: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Sum credits per day and warehouse in the period, sorted by warehouse and then by day."""
    return (
        metering.filter(in_period("start_time", start, end))
        .groupBy(date_of("start_time").alias("usage_date"), "warehouse_name")
        .agg(F.sum("credits_used").alias("total_credits_used"))
        .orderBy(asc_nulls_last("warehouse_name"), "usage_date")
    )


def top_warehouses(
    metering: DataFrame, start: TimestampLike, end: TimestampLike, count: int
) -> DataFrame:
    """Return the period's credit totals for the top warehouses by cloud-services credits."""
    charges = metering.filter(in_period("start_time", start, end)).select(
        "warehouse_name",
        "credits_used_cloud_services",
        "credits_used_compute",
        "credits_used",
    )
    order_by = desc_nulls_last("credits_used_cloud_services"), asc_nulls_last(
        "warehouse_name"
    )
    return sum_by(charges, ["warehouse_name"]).orderBy(*order_by).limit(count)


def warehouse_charges(metering: DataFrame) -> DataFrame:
    """Select warehouse, start time and credits, dropping rows with null warehouse or credits."""
    valid_charges = metering.filter(all_not_null("warehouse_name", "credits_used"))
    return valid_charges.select("warehouse_name", "start_time", "credits_used")


def credit_attribution(metering: DataFrame, query_history: DataFrame) -> DataFrame:
    """Allocate each warehouse's credits to query types in proportion to hourly execution time.

    Credits for hours with no running queries are reported as idle.
    """
    hour_keys = ["warehouse_name", "hour"]
    charges = warehouse_charges(metering).withColumn(
        "hour", truncate_to_hour("start_time")
    )
    last_hour = charges.agg(F.max("hour")).scalar()
    hourly_durations = sum_duration_per_hour(
        running_intervals(query_history), ["warehouse_name", "query_type"], last_hour
    )
    total_micros = F.sum("micros").over(Window.partitionBy(hour_keys))
    shares = hourly_durations.withColumn("share", col("micros") / total_micros)
    allocated_credits = col("credits_used").cast("double") * coalesce("share", lit(1.0))
    return (
        sum_by(charges.drop("start_time"), hour_keys)
        .join(shares, hour_keys, "left")
        .groupBy("warehouse_name", "query_type", isnull("share").alias("is_idle"))
        .agg(F.sum(allocated_credits).alias("credits"))
    )


def quota_alerts(charges: DataFrame, quotas: Sequence[int]) -> DataFrame:
    """Return the time and running total at which each warehouse first hit each monthly quota."""
    keys = ["warehouse_name", "month"]
    charges_with_month = charges.withColumn("month", truncate_to_month("start_time"))
    return (
        running_total(
            charges_with_month,
            keys,
            "start_time",
            "credits_used",
            chunk=timedelta(hours=6),
        )
        .withColumn("quota", explode(lit(list(quotas))))
        .filter(col("running_total") >= col("quota"))
        .groupBy(*keys, "quota")
        .agg(
            F.min("start_time").alias("reached_at"),
            min_by("running_total", "start_time").alias("credits_then"),
        )
    )
