"""Predict ride duration from route, start time and rider type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, lit, lower

from spokehouse.functions.columns import all_not_null
from spokehouse.functions.geo import has_coordinates
from spokehouse.models import ride_features
from spokehouse.models.linear import LinearModel, clip, quantize, fit_least_squares
from spokehouse.models.ride_features import (
    LONGEST_RIDE_S,
    SHORTEST_RIDE_S,
    TYPICAL_RIDE_S,
)


def filter_plausible_rides(trips: DataFrame) -> DataFrame:
    """Keep trips with a start time, start and end coordinates, and a plausible duration."""
    return trips.filter(
        all_not_null("starttime")
        & col("tripduration").between(SHORTEST_RIDE_S, LONGEST_RIDE_S)
        & has_coordinates("start_station_latitude", "start_station_longitude")
        & has_coordinates("end_station_latitude", "end_station_longitude")
    )


def _features() -> dict[str, Column]:
    distance = quantize(ride_features.log_distance(), 0.02)
    return {
        "distance": distance,
        "long_distance": greatest(distance, lit(0.0)),
        "round_trip": ride_features.is_round_trip(),
        "customer": lower("usertype") == "customer",
        **ride_features.time_features(),
    }


def train(rides: DataFrame) -> LinearModel:
    """Fit a regression on log duration, which targets the median and is robust to slow outliers."""
    rides = ride_features.with_base_features(rides)
    return fit_least_squares(rides, _features(), ride_features.log_duration())


def predict(model: LinearModel, rides: DataFrame) -> DataFrame:
    """Add ``predicted_duration`` in seconds. Neither the duration nor the stop time is read."""
    rides = ride_features.with_base_features(rides)
    seconds = TYPICAL_RIDE_S * exp(model.score(_features()))
    return rides.withColumn(
        "predicted_duration", clip(seconds, SHORTEST_RIDE_S, LONGEST_RIDE_S)
    )
