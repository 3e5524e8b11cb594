"""Tests that the models beat simple baselines on held-out rides and have no data leakage."""

import math
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spokehouse.models.linear import fit_least_squares, fit_logistic
from spokehouse.plans import predictions
from spokehouse.sources.inputs import read_table

CUTOFF = pd.Timestamp(predictions.CUTOFF)


@pytest.fixture(scope="module")
def trips(medium_dir):
    return pd.read_parquet(f"{medium_dir}/trips.parquet")


def test_grouped_fitting_recovers_known_weights(spark):
    df = spark.range(1000).selectExpr("id % 10 AS x", "id % 4 = 0 AS flag")
    label = 3 + 2 * col("x") - 5 * col("flag").cast("int")
    model = fit_least_squares(df, {"x": col("x"), "flag": col("flag")}, label)
    assert model.intercept == pytest.approx(3, abs=0.01)
    assert model.weights == pytest.approx({"x": 2, "flag": -5}, abs=0.01)
    assert fit_logistic(df, {"x": col("x")}, lit(False)).intercept < -5


def test_duration_model_beats_median_baseline(spark, medium_dir, trips):
    valid_trips = trips[trips.tripduration.between(60, 10_800)]
    for prefix in ("start", "end"):
        latitude = valid_trips[f"{prefix}_station_latitude"]
        longitude = valid_trips[f"{prefix}_station_longitude"]
        valid_trips = valid_trips[latitude.abs() + longitude.abs() > 0]
    train_median = valid_trips[valid_trips.starttime < CUTOFF].tripduration.median()
    result = predictions.trip_duration_model(spark, medium_dir).toPandas()
    assert sorted(result.tripduration) == sorted(
        valid_trips[valid_trips.starttime >= CUTOFF].tripduration
    )
    mae = (result.predicted_duration - result.tripduration).abs().mean()
    assert mae <= 0.6 * (train_median - result.tripduration).abs().mean()


def test_customers_get_higher_probabilities_than_subscribers(spark, medium_dir, trips):
    result = predictions.usertype_classifier(spark, medium_dir).toPandas()
    assert len(result) == (trips.starttime >= CUTOFF).sum()
    customer_scores, subscriber_scores = (
        result[result.usertype == label].customer_probability.to_numpy()
        for label in ("Customer", "Subscriber")
    )
    assert (customer_scores[:, None] > subscriber_scores).mean() >= 0.8


def test_demand_forecast_beats_station_daily_mean_baseline(spark, medium_dir, trips):
    train_trips = trips[(trips.starttime < CUTOFF) & trips.start_station_id.notna()]
    train_days = (CUTOFF - train_trips.starttime.min().normalize()).days
    baseline = train_trips.groupby("start_station_id").size() / train_days
    result = predictions.station_demand_forecast(spark, medium_dir).toPandas()

    july_trips = trips[trips.starttime.between(CUTOFF, "2018-08-01", inclusive="left")]
    assert len(result) == 31 * len(baseline)
    assert (
        result.actual_rides.sum()
        == july_trips.start_station_id.isin(baseline.index).sum()
    )
    error = math.dist(result.predicted_rides, result.actual_rides)
    assert error <= 0.95 * math.dist(
        result.start_station_id.map(baseline), result.actual_rides
    )


def test_clusters_are_compact_and_stations_are_assigned_to_nearest_centroid(
    spark, medium_dir, trips
):
    hourly_counts = pd.crosstab(trips.start_station_id, trips.starttime.dt.hour)
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 20]
    result = predictions.station_usage_clusters(spark, medium_dir).toPandas()
    result = result.set_index("start_station_id").sort_index()
    assert result.rides.to_dict() == hourly_counts.sum(axis=1).to_dict()
    assert set(result.cluster_id) == {0, 1, 2, 3}

    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0).to_numpy()
    labels = result.cluster_id.to_numpy()
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest_labels = ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.85 * total_sum_of_squares


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "lowest", "highest"),
    [
        (predictions.trip_duration_model, 60, 10_800),
        (predictions.usertype_classifier, 0, 1),
        (predictions.station_demand_forecast, 0, 1_000),
        (predictions.station_usage_clusters, 0, 3),
    ],
)
def test_predictions_stay_in_range_for_edge_case_data(
    spark, request, tables, query, lowest, highest
):
    predicted_values = [
        row[-1] for row in query(spark, request.getfixturevalue(tables)).collect()
    ]
    assert bool(predicted_values) == (tables == "awkward_dir")
    assert all(lowest <= value <= highest for value in predicted_values)


@pytest.mark.parametrize(
    ("query", "forbidden"),
    [
        (
            predictions.trip_duration_model,
            {"tripduration": "60 + tripduration % 7", "stoptime": "NULL"},
        ),
        (
            predictions.usertype_classifier,
            dict.fromkeys(
                ["usertype", "membership_type", "birth_year", "gender"], "NULL"
            ),
        ),
        (predictions.station_demand_forecast, {"start_station_id": "3171"}),
    ],
)
def test_predictions_have_no_data_leakage(spark, small_dir, tmp_path, query, forbidden):
    holdout_condition = (
        "starttime >= '2018-07-01' AND tripduration BETWEEN 60 AND 10800"
    )
    overrides = {
        name: F.expr(f"if({holdout_condition}, {expr}, {name})")
        for name, expr in forbidden.items()
    }
    perturbed_df = read_table(spark, small_dir, "trips").withColumns(overrides)
    perturbed_df.write.parquet(str(tmp_path / "trips.parquet"))
    shutil.copy(f"{small_dir}/city_weather.parquet", tmp_path)
    before, after = (
        sorted(row[-1] for row in query(spark, data_dir).collect())
        for data_dir in (small_dir, str(tmp_path))
    )
    assert after == pytest.approx(before)
