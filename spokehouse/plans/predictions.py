"""Train models on rides before a cutoff date and score the later rides."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.functions.dates import timestamp_literal
from spokehouse.models import demand, duration, rider_type, usage_clusters
from spokehouse.plans.parameters import CITY
from spokehouse.reports import weather
from spokehouse.sources.inputs import read_table

CUTOFF = date(2018, 7, 1)


def _starts_before(cutoff: date) -> Column:
    return col("starttime") < timestamp_literal(cutoff)


def trip_duration_model(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the duration of each plausible holdout ride from route, time and rider features."""
    rides = duration.filter_plausible_rides(read_table(spark, data_dir, "trips"))
    model = duration.train(rides.filter(_starts_before(cutoff)))
    return duration.predict(model, rides.filter(~_starts_before(cutoff))).select(
        "bikeid",
        "starttime",
        "start_station_id",
        "end_station_id",
        "tripduration",
        "predicted_duration",
    )


def usertype_classifier(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each holdout trip was taken by a casual customer."""
    trips = read_table(spark, data_dir, "trips")
    model = rider_type.train(trips.filter(_starts_before(cutoff)))
    return rider_type.predict(model, trips.filter(~_starts_before(cutoff))).select(
        "bikeid", "starttime", "start_station_id", "usertype", "customer_probability"
    )


def station_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = CUTOFF,
    days: int = 31,
    city: str = CITY
) -> DataFrame:
    """Forecast daily departures per station starting at the cutoff, and join the actuals."""
    trips = read_table(spark, data_dir, "trips")
    feeds = read_table(spark, data_dir, "city_weather")
    end_date = cutoff + timedelta(days=days - 1)
    predictions = demand.forecast_departures(
        trips,
        weather.daily_observations(feeds, city),
        weather.forecast(feeds, city),
        cutoff,
        end_date,
    )
    return demand.join_actuals(predictions, trips, cutoff, end_date)


def station_usage_clusters(
    spark: SparkSession, data_dir: str, *, min_rides: int = 20, clusters: int = 4
) -> DataFrame:
    """Cluster stations with at least ``min_rides`` rides by their hourly departure profile."""
    profiles = usage_clusters.build_hourly_profiles(
        read_table(spark, data_dir, "trips"), min_rides
    )
    return usage_clusters.cluster_profiles(profiles, clusters)
