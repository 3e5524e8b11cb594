"""Rider business rules, defined once as SQL UDFs that Spark inlines into each query.

After ``register(spark)`` they can be called by name from SQL, or through the helpers below.
"""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function, current_date, lit

from spokehouse.functions.columns import ColumnOrName

_SQL_UDF_DEFINITIONS = (
    """
    rider_age(birth_year BIGINT, today DATE DEFAULT current_date()) RETURNS BIGINT
    COMMENT 'The age a rider reaches this year'
    RETURN year(today) - birth_year
    """,
    """
    is_weekend(ride_time TIMESTAMP_NTZ) RETURNS BOOLEAN
    COMMENT 'True on Saturdays and Sundays; false otherwise, also without a time'
    RETURN coalesce(dayname(CAST(ride_time AS DATE)) IN ('Sat', 'Sun'), false)
    """,
)


def register(spark: SparkSession) -> None:
    """Register ``rider_age`` and ``is_weekend`` as temporary functions in the session."""
    for definition in _SQL_UDF_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def rider_age(birth_year: ColumnOrName, today: date | None = None) -> Column:
    """Return the current year minus the birth year. ``today`` overrides the current date."""
    as_of_date = current_date() if today is None else lit(today)
    return call_function("rider_age", birth_year, as_of_date)


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Return true on Saturdays and Sundays. Never null."""
    return call_function("is_weekend", timestamp)
