"""Features shared by the ride models. Continuous features are centred on a typical ride."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from spokehouse.functions import riders
from spokehouse.functions.geo import distance_m, has_valid_coordinates
from spokehouse.models.linear import clip

SHORTEST_RIDE_S = 60
TYPICAL_RIDE_S = 720
LONGEST_RIDE_S = 10_800

_START_COORDINATES = ("start_station_latitude", "start_station_longitude")
_END_COORDINATES = ("end_station_latitude", "end_station_longitude")
_TYPICAL_ROUTE_M = 2_000
# Undocking and docking take about as long as riding this far.
_DOCKING_M = 200
_ROUND_TRIP_THRESHOLD_M = 50


def with_base_features(trips: DataFrame) -> DataFrame:
    """Add the ``route_m`` and ``is_weekend`` columns that the features below depend on."""
    riders.register(trips.sparkSession)
    has_valid_endpoints = has_valid_coordinates(
        *_START_COORDINATES
    ) & has_valid_coordinates(*_END_COORDINATES)
    return trips.withColumns(
        {
            "route_m": when(
                has_valid_endpoints, distance_m(*_START_COORDINATES, *_END_COORDINATES)
            ),
            "is_weekend": riders.is_weekend("starttime"),
        }
    )


def is_round_trip() -> Column:
    """Return true if the ride ends where it began, in which case the distance ridden is unknown."""
    return col("route_m") < _ROUND_TRIP_THRESHOLD_M


def log_distance() -> Column:
    """Return the log ratio of route distance to typical distance, or null if it is unknown."""
    return when(~is_round_trip(), log((col("route_m") + _DOCKING_M) / _TYPICAL_ROUTE_M))


def log_duration() -> Column:
    """Return the log ratio of ride duration, clipped to the plausible range, to typical duration."""
    return log(
        clip(col("tripduration"), SHORTEST_RIDE_S, LONGEST_RIDE_S) / TYPICAL_RIDE_S
    )


def time_features() -> dict[str, Column]:
    """Return weekend and time-of-day indicators for the ride's start time."""
    hour = F.hour("starttime")
    is_weekend = col("is_weekend")
    return {
        "weekend": is_weekend,
        "rush_hour": ~is_weekend & hour.isin(7, 8, 9, 16, 17, 18, 19),
        "midday": hour.between(10, 15),
        "night": hour < 6,
    }
