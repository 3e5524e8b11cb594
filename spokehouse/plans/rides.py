"""Common analytical queries on rides and riders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions import riders
from spokehouse.operators.groups import deduplicate_with_counts
from spokehouse.plans.parameters import CITY, TODAY
from spokehouse.reports import rides, weather
from spokehouse.sources.inputs import read_table
from spokehouse.sources.tables import save_table
from spokehouse.sources.work import new_work_folder


def preview_trips(spark: SparkSession, data_dir: str, *, count: int = 100) -> DataFrame:
    """Return up to ``count`` arbitrary trips without a full table scan."""
    return read_table(spark, data_dir, "trips").limit(count)


def trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per calendar month, newest first."""
    return rides.rides_per_month(read_table(spark, data_dir, "trips"))


def rider_age(spark: SparkSession, data_dir: str, *, today: date = TODAY) -> DataFrame:
    """Return each trip's rider birth year and age this year, using the ``rider_age`` SQL UDF."""
    riders.register(spark)
    age = riders.rider_age("birth_year", today)
    return read_table(spark, data_dir, "trips").select("birth_year", age.alias("age"))


def weekend_ride_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a weekend flag to each trip using the ``is_weekend`` SQL UDF."""
    riders.register(spark)
    is_weekend = riders.is_weekend("starttime")
    return read_table(spark, data_dir, "trips").select(
        is_weekend.alias("is_weekend"), "*"
    )


def rides_by_age_and_weekend(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Aggregate weekday and weekend rides by age band and user type."""
    return rides.rides_by_age_and_weekend(read_table(spark, data_dir, "trips"), today)


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips and save them with their occurrence counts."""
    deduplicated = deduplicate_with_counts(read_table(spark, data_dir, "trips"))
    return save_table(deduplicated, new_work_folder(spark, "distinct_trips"))


def trip_quality_report(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Count the trips that fail each data quality check, by month."""
    return rides.quality_by_month(read_table(spark, data_dir, "trips"), today)


def daily_rides_with_weather(
    spark: SparkSession, data_dir: str, *, city: str = CITY
) -> DataFrame:
    """Join daily ride statistics with the city's weather observations, in metric units."""
    observations = weather.daily_observations(
        read_table(spark, data_dir, "city_weather"), city
    )
    return rides.daily_rides_with_weather(
        read_table(spark, data_dir, "trips"), observations
    )
