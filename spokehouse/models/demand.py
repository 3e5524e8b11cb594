"""Forecast daily departures per station.

Daily counts for a single station are too noisy to train on. Instead, network-wide daily rides are
modelled from trend, weekends and weather, then allocated to stations by their historical share.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    least,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from spokehouse.functions import riders
from spokehouse.functions.columns import all_not_null
from spokehouse.functions.dates import (
    date_of,
    truncate_to_day,
    in_date_range,
    timestamp_literal,
)
from spokehouse.models.linear import clip, fit_least_squares
from spokehouse.sources.work import materialize_with_metrics

# Missing weather readings are imputed with the mean over this many days on either side.
_FILL_DAYS = 7
# Predictions are capped at this multiple of the highest historical daily ride count.
_MAX_SURGE = 3


def forecast_departures(
    trips: DataFrame,
    observations: DataFrame,
    forecast: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return daily ``predicted_rides`` through ``end_date`` for stations seen before ``start_date``.

    Only trips and weather ``observations`` from before ``start_date`` are used; from then on the
    weather comes from ``forecast``. Both weather tables have one row per day, in metric units.
    """
    spark = trips.sparkSession
    riders.register(spark)
    departures = count_daily_departures(
        trips.filter(col("starttime") < timestamp_literal(start_date))
    )
    departures, metrics = materialize_with_metrics(
        departures, "departures", rides=F.sum("rides")
    )
    weather = _get_weather_as_of(observations, forecast, start_date)
    network_totals = departures.groupBy("ride_date").agg(F.sum("rides").alias("rides"))
    features = _features(start_date)
    model = fit_least_squares(
        network_totals.join(weather, "ride_date", "left"), features, log("rides")
    )

    forecast_dates = explode(sequence(lit(start_date), lit(end_date))).alias(
        "ride_date"
    )
    upper_bound = network_totals.agg(F.max("rides") * _MAX_SURGE).scalar()
    network_predictions = (
        spark.range(1, numPartitions=1)
        .select(forecast_dates)
        .join(weather, "ride_date", "left")
        .select(
            "ride_date",
            least(exp(model.score(features)), upper_bound).alias("network_rides"),
        )
    )
    station_shares = departures.groupBy("start_station_id").agg(
        (F.sum("rides") / metrics["rides"]).alias("share")
    )
    return (
        station_shares.select("*", forecast_dates)
        .join(network_predictions, "ride_date")
        .selectExpr(
            "start_station_id", "ride_date", "share * network_rides AS predicted_rides"
        )
    )


def join_actuals(
    predictions: DataFrame, trips: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Join predictions to the ``actual_rides`` per station and day, for evaluation."""
    actuals = count_daily_departures(
        trips.filter(in_date_range("starttime", start_date, end_date))
    )
    join_keys = ["start_station_id", "ride_date"]
    return predictions.join(actuals, join_keys, "left").select(
        *join_keys, coalesce("rides", lit(0)).alias("actual_rides"), "predicted_rides"
    )


def count_daily_departures(trips: DataFrame) -> DataFrame:
    """Count rides per start station and day."""
    valid_trips = trips.filter(all_not_null("start_station_id"))
    by_station_day = valid_trips.groupBy(
        "start_station_id", date_of("starttime").alias("ride_date")
    )
    return by_station_day.agg(count("*").alias("rides"))


def _features(reference_date: date) -> dict[str, Column]:
    return {
        "years": datediff("ride_date", lit(reference_date)) / 365.25,
        "weekend": riders.is_weekend(truncate_to_day("ride_date")),
        "warmth": (clip(col("temperature_c"), -30, 40) - 15) / 10,
        "rain": log1p(clip(col("precipitation_mm"), 0, 200)),
    }


def _get_weather_as_of(
    observations: DataFrame, forecast: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the weather per ``ride_date`` as known on ``as_of_date``, imputing short gaps."""
    is_past = col("weather_date") < as_of_date
    daily_weather = observations.filter(is_past).union(forecast.filter(~is_past))
    with_offsets = daily_weather.withColumn(
        "shift", explode(sequence(lit(-_FILL_DAYS), lit(_FILL_DAYS)))
    )
    imputed_columns = [
        coalesce(F.max(when(col("shift") == 0, col(name))), avg(name)).alias(name)
        for name in ("temperature_c", "precipitation_mm")
    ]
    return with_offsets.groupBy(
        date_add("weather_date", "shift").alias("ride_date")
    ).agg(*imputed_columns)
