"""Forecasting and clustering models for weight trajectories."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millrace.functions.values import days_between
from millrace.operators.clustering import with_clusters
from millrace.operators.measurements.series import get_baseline_and_latest

# Weights above this many kilograms are assumed to have a misplaced decimal point.
MAX_PLAUSIBLE_WEIGHT = 300
# Every fifth person is held out of training to measure forecast error.
HOLDOUT_MODULUS = 5
# Features are treated as collinear when their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-12


def build_trajectories(weights: DataFrame) -> DataFrame:
    """Return the first and last plausible weight of each person weighed on two or more dates."""
    first_and_last = get_baseline_and_latest(
        weights.filter(F.col("weight") <= MAX_PLAUSIBLE_WEIGHT)
    )
    return first_and_last.filter(F.col("baseline_date") < F.col("latest_date")).select(
        "person_id",
        (F.col("person_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
        F.col("baseline_weight").alias("first_weight"),
        days_between("baseline_date", "latest_date").alias("days_between"),
        F.col("latest_weight").alias("last_weight"),
    )


@dataclass(frozen=True)
class WeightForecast:
    """Linear regression of a later weight on the first weight, elapsed days and their interaction.

    Both fields are ``None`` when the training data doesn't determine a unique fit.
    """

    intercept: float | None = None
    coefficients: list[float] | None = None

    @classmethod
    def fit(cls, training_df: DataFrame) -> WeightForecast:
        """Fit by ordinary least squares, using means and covariances from a single aggregation."""
        features = _features()
        columns = [*features, F.col("last_weight")]
        count, means, covariances = training_df.agg(
            F.count("*"),
            F.array(*map(F.avg, columns)),
            F.array(
                *[F.array(*[F.covar_pop(a, b) for b in columns]) for a in features]
            ),
        ).first()
        if count <= len(features):
            return cls()
        feature_cov = np.array(covariances)[:, :-1]
        target_cov = np.array(covariances)[:, -1]
        scale = np.sqrt(np.diag(feature_cov))
        if not scale.all():
            return cls()
        correlations = feature_cov / np.outer(scale, scale)
        if np.linalg.eigvalsh(correlations).min() < _RANK_TOLERANCE:
            return cls()
        coefficients = np.linalg.solve(correlations, target_cov / scale) / scale
        return cls(float(means[-1] - coefficients @ means[:-1]), coefficients.tolist())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_weight`` to rows that have ``first_weight`` and ``days_between``."""
        terms = [
            feature * coef
            for feature, coef in zip(_features(), self.coefficients or [])
        ]
        prediction = sum(terms, F.lit(self.intercept).cast("double"))
        return df.withColumn("predicted_weight", prediction)


def evaluate_forecast(predictions: DataFrame) -> Row:
    """Return the holdout set's size, mean absolute error and root mean squared error."""
    error = F.col("predicted_weight") - F.col("last_weight")
    return (
        predictions.filter("held_out")
        .agg(
            F.count("*").alias("held_out_count"),
            F.avg(F.abs(error)).alias("mean_absolute_error"),
            F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"),
        )
        .first()
    )


def cluster_trajectories(weights: DataFrame, cluster_count: int = 4) -> DataFrame:
    """Cluster people by first weight and weight change, both in unscaled kilograms."""
    change = F.col("last_weight") - F.col("first_weight")
    points = build_trajectories(weights).select(
        "person_id", "first_weight", change.alias("weight_change")
    )
    return with_clusters(
        points, ["first_weight", "weight_change"], cluster_count
    ).select(
        *points.columns,
        "cluster_no",
        F.col("centre")[0].alias("centre_weight"),
        F.col("centre")[1].alias("centre_change"),
    )


def _features() -> list[Column]:
    first_weight = F.col("first_weight")
    days = F.col("days_between")
    return [first_weight, days, first_weight * days]
