"""Daily weather from an external provider whose feeds have duplicate dates and different units."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from spokehouse.operators.groups import first_per_key


def of_city(weather: DataFrame, city: str) -> DataFrame:
    """Return the raw provider rows whose city name matches exactly."""
    return weather.filter(col("city_name") == city)


def _latest_per_day(weather: DataFrame, city: str, feed: str) -> DataFrame:
    order_by = [
        desc_nulls_last(c) for c in ("issued_date", "temperature", "precipitation")
    ]
    feed_df = of_city(weather, city).filter(col("feed") == feed)
    return first_per_key(feed_df, ["weather_date"], order_by)


def daily_observations(weather: DataFrame, city: str) -> DataFrame:
    """Return each day's latest revised observation, converted from Fahrenheit and inches."""
    return _latest_per_day(weather, city, "history").select(
        "weather_date",
        ((col("temperature") - 32) * 5 / 9).alias("temperature_c"),
        (col("precipitation") * 25.4).alias("precipitation_mm"),
    )


def forecast(weather: DataFrame, city: str) -> DataFrame:
    """Return the latest forecast for each day. This feed already uses metric units."""
    return _latest_per_day(weather, city, "forecast").selectExpr(
        "weather_date",
        "temperature AS temperature_c",
        "precipitation AS precipitation_mm",
    )
