"""Queries on third-party data: shop locations and weather."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.plans.parameters import CITY
from spokehouse.reports import places, weather
from spokehouse.sources.inputs import read_table


def places_in_city(
    spark: SparkSession, data_dir: str, *, city: str = CITY
) -> DataFrame:
    """Return the shops in the given city."""
    return places.filter_by_city(read_table(spark, data_dir, "places"), city)


def city_weather_lookup(
    spark: SparkSession, data_dir: str, *, city: str = CITY
) -> DataFrame:
    """Return the provider's raw forecast and historical weather records for the city."""
    return weather.of_city(read_table(spark, data_dir, "city_weather"), city)


def nearest_station_to_places(
    spark: SparkSession, data_dir: str, *, city: str = CITY
) -> DataFrame:
    """Find the nearest bike station to each shop in the city."""
    trips = read_table(spark, data_dir, "trips")
    return places.nearest_station(places_in_city(spark, data_dir, city=city), trips)


def arrivals_near_places(
    spark: SparkSession, data_dir: str, *, metres: float = 250.0
) -> DataFrame:
    """Count the rides that end within ``metres`` of each shop."""
    shops = read_table(spark, data_dir, "places")
    trips = read_table(spark, data_dir, "trips")
    return places.arrivals_nearby(shops, trips, metres)
