"""Classify riders as casual customers or subscribers from ride features, without personal data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from spokehouse.models import ride_features
from spokehouse.models.linear import LinearModel, clip, quantize, fit_logistic


def _features() -> dict[str, Column]:
    log_pace = ride_features.log_duration() - ride_features.log_distance()
    return {
        "duration": quantize(ride_features.log_duration(), 0.2),
        "slowness": quantize(clip(log_pace, -1.5, 1.5), 0.05),
        "round_trip": ride_features.is_round_trip(),
        **ride_features.time_features(),
    }


def train(trips: DataFrame) -> LinearModel:
    """Fit a logistic regression on the trips whose user type is Customer or Subscriber."""
    trips = ride_features.with_base_features(trips)
    labelled_trips = trips.filter(col("usertype").isin("Customer", "Subscriber"))
    return fit_logistic(labelled_trips, _features(), col("usertype") == "Customer")


def predict(model: LinearModel, trips: DataFrame) -> DataFrame:
    """Add ``customer_probability`` to every trip, even if its user type or other fields are null."""
    trips = ride_features.with_base_features(trips)
    return trips.withColumn(
        "customer_probability", 1 / (1 + exp(-model.score(_features())))
    )
