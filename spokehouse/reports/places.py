"""Reports on bike network coverage of shops from a third-party dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lower

from spokehouse.functions.columns import all_not_null
from spokehouse.operators.joins import join_groups, repartition_across_cores
from spokehouse.operators.spatial import find_nearest_site, join_sites_within_radius
from spokehouse.sources.work import materialize


def filter_by_city(places: DataFrame, city: str) -> DataFrame:
    """Filter places by city. Matching is case-insensitive but does not trim whitespace."""
    return places.filter(lower("city") == city.lower())


def nearest_station(places: DataFrame, trips: DataFrame) -> DataFrame:
    """Find each place's nearest station, using all start coordinates recorded for each station."""
    station_locations = trips.filter(all_not_null("start_station_id")).selectExpr(
        "start_station_id AS station_id",
        "start_station_latitude AS site_latitude",
        "start_station_longitude AS site_longitude",
    )
    return find_nearest_site(places, station_locations, "place_id", "station_id")


def arrivals_nearby(places: DataFrame, trips: DataFrame, radius_m: float) -> DataFrame:
    """Count arrivals and distinct end stations within ``radius_m`` metres of each place.

    Trips are pre-aggregated and place coordinates are deduplicated before the spatial join.
    """
    arrivals = trips.selectExpr(
        "end_station_id",
        "end_station_latitude AS site_latitude",
        "end_station_longitude AS site_longitude",
    )
    arrival_counts = materialize(arrivals.groupBy(*arrivals.columns).count(), "docks")
    coord_cols = ["latitude", "longitude"]
    nearby_counts = (
        join_sites_within_radius(
            repartition_across_cores(places.select(coord_cols).distinct(), *coord_cols),
            arrival_counts,
            radius_m,
        )
        .groupBy(coord_cols)
        .agg(
            F.sum("count").alias("arrivals"),
            count_distinct("end_station_id").alias("stations"),
        )
    )
    places_with_counts = join_groups(places, nearby_counts, coord_cols, "left")
    return places_with_counts.select("place_id", "arrivals", "stations").fillna(0)
