"""Graph analysis of the station network. Trips are first aggregated to one row per route."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, expr, split

from spokehouse.functions.columns import all_not_null
from spokehouse.operators.communities import detect_communities
from spokehouse.operators.groups import top_per_key
from spokehouse.operators.joins import join_groups
from spokehouse.operators.pagerank import pagerank
from spokehouse.operators.reachability import connected_components
from spokehouse.operators.sketches import frequent_items
from spokehouse.sources.work import materialize

_ROUTE_COLUMNS = ("start_station_id", "end_station_id")


def routes(trips: DataFrame) -> DataFrame:
    """Count rides per start and end station, excluding trips where either is null."""
    return (
        trips.filter(all_not_null(*_ROUTE_COLUMNS))
        .groupBy(*_ROUTE_COLUMNS)
        .agg(F.count("*").alias("rides"))
    )


def top_destinations(trips: DataFrame, count: int) -> DataFrame:
    """Return each start station's top ``count`` destinations and their share of its rides."""
    route_counts = routes(trips)
    departures = route_counts.groupBy("start_station_id").agg(
        F.sum("rides").alias("departures")
    )
    order_by = [desc("rides"), "end_station_id"]
    return (
        top_per_key(route_counts, ["start_station_id"], order_by, count, "position")
        .join(departures, "start_station_id")
        .withColumn("share", col("rides") / col("departures"))
        .select("start_station_id", "position", "end_station_id", "rides", "share")
    )


def frequent_routes(trips: DataFrame, min_share: float, max_error: float) -> DataFrame:
    """Find routes with at least ``min_share`` of all rides using a frequent-items sketch."""
    route_key = concat_ws(" ", *_ROUTE_COLUMNS)
    estimates = frequent_items(
        trips.filter(all_not_null(*_ROUTE_COLUMNS)), route_key, min_share, max_error
    )
    station_cols = [
        split("item", " ")[i].cast("bigint").alias(name)
        for i, name in enumerate(_ROUTE_COLUMNS)
    ]
    return estimates.select(*station_cols, col("estimate").alias("approx_rides"))


def station_rank(trips: DataFrame) -> DataFrame:
    """Compute each station's PageRank, weighting routes by ride count."""
    return pagerank(routes(trips).toDF("src", "dst", "weight")).toDF(
        "station_id", "score"
    )


def service_areas(trips: DataFrame) -> DataFrame:
    """Label each station with the lowest station ID and the size of its connected component."""
    edges = materialize(
        trips.select(*_ROUTE_COLUMNS).toDF("src", "dst").distinct(), "links"
    )
    stations = edges.selectExpr("explode(array(src, dst)) AS node").dropna().distinct()
    return connected_components(stations, edges).toDF(
        "station_id", "area_id", "area_stations"
    )


def detect_zones(trips: DataFrame) -> DataFrame:
    """Assign each station to a zone using community detection on the route graph.

    ``zone_id`` is the zone's lowest station ID. ``zone_rides`` counts rides that start in the
    zone, and ``stay_share`` is the fraction of those that also end in it.
    """
    edges = materialize(routes(trips).toDF("src", "dst", "weight"), "routes")
    members = materialize(detect_communities(edges), "members")
    zone_traffic = (
        edges.join(members.toDF("src", "community"), "src")
        .join(members.toDF("dst", "end_community"), "dst")
        .groupBy("community")
        .agg(
            F.sum("weight").alias("zone_rides"),
            expr(
                "sum(if(community = end_community, weight, 0)) / sum(weight) AS stay_share"
            ),
        )
    )
    zone_sizes = members.groupBy("community").agg(
        F.min("node").alias("zone_id"), F.count("*").alias("zone_stations")
    )
    zone_stats = zone_sizes.join(zone_traffic, "community", "left").fillna(
        0, ["zone_rides"]
    )
    station_zones = join_groups(members, zone_stats, ["community"])
    return station_zones.drop("community").withColumnRenamed("node", "station_id")
