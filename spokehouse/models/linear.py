"""Linear models fitted with MLlib after a single pass over the data and scored in plain SQL.

Features are coarse enough that many rows share the same values. Rows are grouped by feature values
and each group is weighted by its row count, which gives the same model as fitting the raw rows.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    greatest,
    least,
    lit,
    rint,
    when,
)

from spokehouse.sources.work import materialize_with_metrics

Features = Mapping[str, Column]

# Just enough regularization to keep the weights finite when features are constant or collinear.
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per named feature."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self, features: Features) -> Column:
        """Return the linear predictor. Null features are treated as 0, as in training."""
        terms = (
            _to_double_or_zero(features[name]) * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, lit(self.intercept))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``. Null stays null and NaN becomes ``high``."""
    return when(value.isNotNull(), greatest(least(value, lit(high)), lit(low)))


def quantize(value: Column, step: float) -> Column:
    """Round to the nearest multiple of ``step``."""
    return rint(value / step) * step


def fit_least_squares(df: DataFrame, features: Features, label: Column) -> LinearModel:
    """Fit a linear regression. Empty input gives a model that always predicts 0."""
    training_df = df.groupBy(_build_feature_columns(features)).agg(
        avg(label).alias("label"), _count_as_weight()
    )
    training_df, label_stats = _materialize_training_data(training_df)
    if label_stats["lowest"] == label_stats["highest"]:
        return LinearModel(label_stats["lowest"] or 0.0)
    estimator = LinearRegression(
        weightCol="weight", regParam=_L2_PENALTY, solver="normal"
    )
    return _fit_estimator(estimator, training_df, features)


def fit_logistic(df: DataFrame, features: Features, label: Column) -> LinearModel:
    """Fit a binary logistic regression. Fewer than two classes gives an intercept-only model."""
    training_df = df.groupBy(
        *_build_feature_columns(features), label.cast("double").alias("label")
    ).agg(_count_as_weight())
    training_df, label_stats = _materialize_training_data(training_df)
    if label_stats["lowest"] == label_stats["highest"]:
        smoothed_log_odds = math.log1p(label_stats["rows"] or 0)
        return LinearModel(
            smoothed_log_odds if label_stats["lowest"] else -smoothed_log_odds
        )
    estimator = LogisticRegression(weightCol="weight", regParam=_L2_PENALTY, tol=1e-4)
    return _fit_estimator(estimator, training_df, features)


def _to_double_or_zero(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))


def _build_feature_columns(features: Features) -> list[Column]:
    return [_to_double_or_zero(value).alias(name) for name, value in features.items()]


def _count_as_weight() -> Column:
    return count("*").alias("weight")


def _materialize_training_data(
    training_df: DataFrame,
) -> tuple[DataFrame, dict[str, float | None]]:
    return materialize_with_metrics(
        training_df,
        "training",
        lowest=F.min("label"),
        highest=F.max("label"),
        rows=F.sum("weight"),
    )


def _fit_estimator(
    estimator: LinearRegression | LogisticRegression,
    training_df: DataFrame,
    features: Features,
) -> LinearModel:
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector(array(*features)))
    )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )
