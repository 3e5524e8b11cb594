"""Reports on station traffic and bike movements."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from spokehouse.functions.columns import all_not_null
from spokehouse.functions.dates import (
    date_of,
    truncate_to_hour,
    timestamp_literal,
    truncate_to_month,
)
from spokehouse.functions.geo import has_coordinates
from spokehouse.operators.sequences import running_total, with_previous_value
from spokehouse.sources.work import materialize

# 2**13 HyperLogLog registers keep the standard error of a distinct count near 1 percent.
_SKETCH_BITS = 13


class StationReport(NamedTuple):
    """A station's departing ``trips`` and their ``destinations``, by descending ride count."""

    trips: DataFrame
    destinations: DataFrame


def station_report(trips: DataFrame, station_id: int) -> StationReport:
    """Return a station's departing trips and ranked destinations from a single table scan.

    The filtered trips are materialized to storage rather than cached, so they survive executor
    loss and use no memory.
    """
    station_trips = materialize(
        trips.filter(col("start_station_id") == station_id), "station_trips"
    )
    by_destination = station_trips.groupBy("end_station_id", "end_station_name")
    ranked_destinations = by_destination.agg(count("*").alias("rides")).orderBy(
        desc("rides")
    )
    return StationReport(station_trips, ranked_destinations)


def search_by_name(trips: DataFrame, pattern: str) -> DataFrame:
    """Find distinct start station names and coordinates by a case-insensitive LIKE pattern."""
    return (
        trips.filter(lower("start_station_name").like(pattern.lower()))
        .select(
            "start_station_name", "start_station_latitude", "start_station_longitude"
        )
        .distinct()
    )


def explode_station_events(trips: DataFrame, *attributes: str) -> DataFrame:
    """Explode trips into departure and arrival events in one scan, dropping null station IDs.

    ``attributes`` are additional station attributes to include: name, latitude or longitude.
    """

    def build_event(prefix: str, time_column: str) -> Column:
        return struct(
            lit(prefix == "start").alias("is_departure"),
            col(time_column).alias("seen_at"),
            col(f"{prefix}_station_id").alias("station_id"),
            *[
                col(f"{prefix}_station_{attribute}").alias(attribute)
                for attribute in attributes
            ],
        )

    events = inline(
        array(build_event("start", "starttime"), build_event("end", "stoptime"))
    )
    return trips.select(events).filter(all_not_null("station_id"))


def _traffic_aggregates() -> list[Column]:
    return [
        count_if("is_departure").alias("departures"),
        count_if(~col("is_departure")).alias("arrivals"),
    ]


def build_station_directory(trips: DataFrame) -> DataFrame:
    """Return each station's latest name and coordinates, distinct name count and traffic totals.

    Events are pre-aggregated by station, name and coordinates, so only those aggregates are
    shuffled. Null timestamps count as earliest; ties are broken by the lowest value.
    """
    station_versions = (
        explode_station_events(trips, "name", "latitude", "longitude")
        .groupBy("station_id", "name", "latitude", "longitude")
        .agg(F.max("seen_at").alias("seen_at"), *_traffic_aggregates())
    )

    def get_latest(is_valid: Column, *columns: str) -> Column:
        latest_first = isnull("seen_at"), timestamp_literal("2000-01-01") - col(
            "seen_at"
        )
        return F.min(when(is_valid, struct(*latest_first, *columns)))

    coordinates = get_latest(
        has_coordinates("latitude", "longitude"), "latitude", "longitude"
    )
    return station_versions.groupBy("station_id").agg(
        get_latest(all_not_null("name"), "name")["name"].alias("station_name"),
        coordinates["latitude"].alias("latitude"),
        coordinates["longitude"].alias("longitude"),
        count_distinct("name").alias("name_count"),
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
    )


def hourly_flow(trips: DataFrame) -> DataFrame:
    """Return departures, arrivals and net bike inflow per station and clock hour."""
    return (
        explode_station_events(trips)
        .filter(all_not_null("seen_at"))
        .groupBy("station_id", truncate_to_hour("seen_at").alias("hour_start"))
        .agg(*_traffic_aggregates())
        .withColumn("net_flow", col("arrivals") - col("departures"))
    )


def daily_stock_needs(trips: DataFrame) -> DataFrame:
    """Return the number of bikes and free docks each station needs at the start of each day.

    These are the largest deficit and surplus in the day's running total of net flow, evaluated
    at every departure and arrival. Events with the same timestamp offset each other.
    """
    events = explode_station_events(trips).filter(all_not_null("seen_at"))
    net_flow = when(col("is_departure"), -1).otherwise(1).alias("net_flow")
    flows = events.select(
        "station_id", date_of("seen_at").alias("flow_date"), "seen_at", net_flow
    )
    return (
        running_total(
            flows,
            ["station_id", "flow_date"],
            "seen_at",
            "net_flow",
            timedelta(hours=1),
        )
        .withColumnRenamed("running_total", "level")
        .groupBy("station_id", "flow_date")
        .agg(
            greatest(-F.min("level"), lit(0)).alias("bikes_needed"),
            greatest(F.max("level"), lit(0)).alias("docks_needed"),
            F.sum("net_flow").alias("net_flow"),
        )
    )


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Count relocations per station pair: a bike ends at one and next starts from the other."""
    bike_trips = trips.filter(all_not_null("bikeid", "starttime")).select(
        "bikeid", "starttime", "start_station_id", "end_station_id"
    )
    return (
        with_previous_value(bike_trips, "bikeid", "starttime", "end_station_id")
        .selectExpr(
            "previous AS from_station_id", "start_station_id AS to_station_id", "bikeid"
        )
        .filter("from_station_id != to_station_id")
        .groupBy("from_station_id", "to_station_id")
        .agg(count("*").alias("moves"), count_distinct("bikeid").alias("bikes"))
    )


def approx_bikes_per_month(trips: DataFrame) -> DataFrame:
    """Return the ride count and approximate distinct bike count per start station and month."""
    approx_bike_count = hll_sketch_estimate(hll_sketch_agg("bikeid", _SKETCH_BITS))
    return (
        trips.filter(all_not_null("start_station_id", "starttime", "bikeid"))
        .groupBy("start_station_id", truncate_to_month("starttime").alias("month"))
        .agg(count("*").alias("rides"), approx_bike_count.alias("approx_bikes"))
    )
