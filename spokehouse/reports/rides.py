"""Reports on rides and riders."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc_nulls_last, when

from spokehouse.functions import riders
from spokehouse.functions.casts import rounded_mean
from spokehouse.functions.columns import all_not_null
from spokehouse.functions.dates import date_of, truncate_to_month
from spokehouse.functions.geo import has_coordinates

MAX_PLAUSIBLE_AGE = 99


def rides_per_month(trips: DataFrame) -> DataFrame:
    """Count rides per calendar month, newest first, with null start times last."""
    by_month = trips.groupBy(truncate_to_month("starttime").alias("month"))
    return by_month.agg(count("*").alias("rides")).orderBy(desc_nulls_last("month"))


def rides_by_age_and_weekend(trips: DataFrame, today: date) -> DataFrame:
    """Aggregate ride count and average duration by ten-year age band, user type and weekend flag.

    Implausible and unknown ages both get a null age band.
    """
    riders.register(trips.sparkSession)
    enriched_trips = trips.select(
        riders.rider_age("birth_year", today).alias("age"),
        "usertype",
        riders.is_weekend("starttime").alias("is_weekend"),
        "tripduration",
    )
    age = col("age")
    age_band = when(age.between(0, MAX_PLAUSIBLE_AGE), (age - age % 10).cast("int"))
    return enriched_trips.groupBy(
        age_band.alias("age_band"), "usertype", "is_weekend"
    ).agg(
        count("*").alias("rides"),
        rounded_mean(F.sum("tripduration"), count("tripduration")).alias(
            "avg_duration"
        ),
    )


def riders_born_before(trips: DataFrame, year: int, *keys: str) -> DataFrame:
    """Aggregate ride count and average duration for riders born before ``year``.

    Results are grouped by birth year, gender and any additional ``keys``.
    """
    return (
        trips.filter(col("birth_year") < year)
        .groupBy(*keys, "birth_year", "gender")
        .agg(count("*").alias("rides"), avg("tripduration").alias("avg_duration"))
    )


def implausible_birth_year(today: date) -> Column:
    """Flag birth years in the future or too far in the past. Nulls evaluate to false."""
    is_plausible = col("birth_year").between(today.year - MAX_PLAUSIBLE_AGE, today.year)
    return all_not_null("birth_year") & ~is_plausible


def quality_by_month(trips: DataFrame, today: date) -> DataFrame:
    """Count rides and failures of each data quality check per month. A ride can fail several."""
    failure_conditions = {
        "bad_duration": ~all_not_null("tripduration") | (col("tripduration") <= 0),
        "bad_times": ~all_not_null("starttime", "stoptime")
        | (col("stoptime") < col("starttime")),
        "missing_station": ~all_not_null("start_station_id", "end_station_id"),
        "bad_position": ~has_coordinates(
            "start_station_latitude", "start_station_longitude"
        )
        | ~has_coordinates("end_station_latitude", "end_station_longitude"),
        "bad_birth_year": implausible_birth_year(today),
    }
    return trips.groupBy(truncate_to_month("starttime").alias("month")).agg(
        count("*").alias("rides"),
        *[
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )


def daily_rides_with_weather(trips: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Left join daily ride count and average duration to the weather for that day.

    ``daily_weather`` must have one row per ``weather_date``.
    """
    daily_rides = (
        trips.filter(all_not_null("starttime"))
        .groupBy(date_of("starttime").alias("ride_date"))
        .agg(count("*").alias("rides"), avg("tripduration").alias("avg_duration"))
    )
    weather = daily_weather.withColumnRenamed("weather_date", "ride_date")
    return daily_rides.join(weather, "ride_date", "left")


def monthly_rides_by_source(trips: DataFrame, archived_trips: DataFrame) -> DataFrame:
    """Count rides by month and user type, separately for the table and the flattened archive."""
    current_trips = trips.selectExpr(
        "starttime", "usertype AS user_type", "false AS archived"
    )
    all_trips = current_trips.union(
        archived_trips.selectExpr("start_time", "user_type", "true")
    )
    return all_trips.groupBy(
        truncate_to_month("starttime").alias("month"), "user_type"
    ).agg(
        count_if(~col("archived")).alias("table_rides"),
        count_if("archived").alias("archive_rides"),
    )
