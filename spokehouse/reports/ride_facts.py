"""Monthly ride facts: the aggregates maintained by the incremental jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from spokehouse.functions.casts import rounded_mean
from spokehouse.functions.dates import truncate_to_month
from spokehouse.operators.history import with_is_current
from spokehouse.schemas import BIGINT, TIMESTAMP, struct

# Totals are additive across batches; facts are not, because they contain an average.
TOTALS_SCHEMA = struct(
    month=TIMESTAMP, number_of_rides=BIGINT, total_duration=BIGINT, timed_rides=BIGINT
)
FACTS_SCHEMA = struct(
    month=TIMESTAMP, number_of_rides=BIGINT, total_duration=BIGINT, avg_duration=BIGINT
)


def monthly_totals(rides: DataFrame, *keys: str, sign: Column | int = 1) -> DataFrame:
    """Aggregate ride count, total duration and non-null duration count by month and ``keys``.

    Rides with a ``sign`` of -1 are subtracted from the totals.
    """
    signed_rides = rides.withColumn("_sign", lit(sign))
    return signed_rides.groupBy(
        *keys, truncate_to_month("starttime").alias("month")
    ).agg(
        F.sum("_sign").alias("number_of_rides"),
        expr("sum(_sign * tripduration) AS total_duration"),
        expr("sum(if(tripduration IS NULL, 0, _sign)) AS timed_rides"),
    )


def with_avg_duration(totals: DataFrame) -> DataFrame:
    """Replace ``timed_rides`` with ``avg_duration``, rounded to two decimal places.

    Total and average duration are both null when ``timed_rides`` is 0.
    """
    return totals.withColumns(
        {
            "total_duration": when(col("timed_rides") != 0, col("total_duration")),
            "avg_duration": rounded_mean("total_duration", "timed_rides"),
        }
    ).drop("timed_rides")


def to_fact_rows(totals: DataFrame) -> DataFrame:
    """Convert totals to fact rows, rounding the two-decimal average again to whole seconds."""
    return with_avg_duration(totals).withColumn(
        "avg_duration", F.round("avg_duration").cast("bigint")
    )


def monthly_facts(rides: DataFrame) -> DataFrame:
    """Aggregate rides into one fact row per month."""
    return to_fact_rows(monthly_totals(rides))


def reconcile(change_log: DataFrame) -> DataFrame:
    """Reconcile a monthly rollup that counts every change as a ride against the current table."""
    by_month = with_is_current(change_log).groupBy(
        truncate_to_month("starttime").alias("month")
    )
    totals = by_month.agg(
        count("*").alias("fact_rides"),
        F.sum("tripduration").alias("fact_duration"),
        count_if("is_current").alias("table_rides"),
        F.sum(when(col("is_current"), col("tripduration"))).alias("table_duration"),
    )
    in_balance = expr("fact_rides = table_rides AND fact_duration = table_duration")
    return totals.fillna(0).withColumn("in_balance", in_balance)
