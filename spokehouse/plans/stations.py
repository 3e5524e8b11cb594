"""Queries for stations, routes and the station network."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.reports import network, stations
from spokehouse.sources.inputs import read_table
from spokehouse.sources.tables import save_table
from spokehouse.sources.work import new_work_folder

BUSIEST_STATION = 3171


def station_top_destinations(
    spark: SparkSession, data_dir: str, *, station: int = BUSIEST_STATION
) -> DataFrame:
    """Materialize a station's trips and rank their destinations by ride count."""
    trips = read_table(spark, data_dir, "trips")
    return stations.station_report(trips, station).destinations


def station_name_search(
    spark: SparkSession, data_dir: str, *, pattern: str = "%lexington ave%"
) -> DataFrame:
    """Return start station names matching a case-insensitive LIKE pattern, with coordinates."""
    return stations.search_by_name(read_table(spark, data_dir, "trips"), pattern)


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the latest record per station from trip start and end stations."""
    directory = stations.build_station_directory(read_table(spark, data_dir, "trips"))
    return save_table(directory, new_work_folder(spark, "stations"))


def station_stock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needed at midnight to meet daily demand."""
    return stations.daily_stock_needs(read_table(spark, data_dir, "trips"))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often bikes were moved between stations without a recorded ride."""
    return stations.bike_relocations(read_table(spark, data_dir, "trips"))


def approx_bikes_per_station_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct bike count per start station and month."""
    return stations.approx_bikes_per_month(read_table(spark, data_dir, "trips"))


def top_destinations_per_station(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the top ``count`` destinations for each start station."""
    return network.top_destinations(read_table(spark, data_dir, "trips"), count)


def approx_frequent_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.001,
    max_error: float = 0.0002
) -> DataFrame:
    """Return approximate counts for routes with at least ``min_share`` of all rides."""
    return network.frequent_routes(
        read_table(spark, data_dir, "trips"), min_share, max_error
    )


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank in the route graph."""
    return network.station_rank(read_table(spark, data_dir, "trips"))


def station_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into service areas, the connected components of the route graph."""
    return network.service_areas(read_table(spark, data_dir, "trips"))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into zones using community detection on the route graph."""
    return network.detect_zones(read_table(spark, data_dir, "trips"))
