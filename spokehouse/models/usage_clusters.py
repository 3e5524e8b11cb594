"""Cluster stations by their hourly distribution of departures."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from spokehouse.functions.columns import all_not_null
from spokehouse.sources.work import materialize_with_metrics

# K-means can converge to a poor local optimum, so keep the best of several initializations.
_KMEANS_INIT_RUNS = 3


def build_hourly_profiles(trips: DataFrame, min_rides: int) -> DataFrame:
    """Return ``rides`` and a ``profile`` of hourly shares per station with at least ``min_rides``."""
    hourly_counts = (
        trips.filter(all_not_null("start_station_id", "starttime"))
        .groupBy("start_station_id", F.hour("starttime").alias("hour"))
        .count()
    )
    hourly_shares = [
        expr(f"sum(if(hour = {hour}, count, 0)) / sum(count)") for hour in range(24)
    ]
    return (
        hourly_counts.groupBy("start_station_id")
        .agg(F.sum("count").alias("rides"), array(hourly_shares).alias("profile"))
        .filter(col("rides") >= min_rides)
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means and replace each ``profile`` with a ``cluster_id`` in ``[0, num_clusters)``."""
    profiles, metrics = materialize_with_metrics(
        profiles, "profiles", stations=count("*")
    )
    if min(num_clusters, metrics["stations"]) < 2:
        return profiles.drop("profile").withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    models = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-9, predictionCol="cluster_id"
        ).fit(features_df)
        for seed in range(_KMEANS_INIT_RUNS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("profile", "features")
