"""Ridge regressions solved from covariances, which Spark aggregates in one pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.matrices import from_matrix, to_matrix
from hazecast.operators.moments import covariances
from hazecast.sources.small import create_small_dataframe


@dataclass(frozen=True)
class RidgeModel:
    """A linear model: ``intercept`` plus a weighted sum of the standardised features."""

    intercept: float
    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        terms = zip(self.features, self.means, self.scales, self.weights)
        return sum(
            (
                (F.col(name) - mean) * (weight / scale)
                for name, mean, scale, weight in terms
            ),
            F.lit(self.intercept),
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term``: the intercept, then each feature with its mean and scale."""
        terms = zip(self.features, self.weights, self.means, self.scales)
        rows = [("intercept", self.intercept, None, None), *terms]
        return create_small_dataframe(
            spark, rows, "term string, weight double, mean double, scale double"
        )


def fit_ridge(
    df: DataFrame, features: Sequence[str], label: str, penalty: float = 0.01
) -> RidgeModel | None:
    """Fit a ridge regression, or return None if ``df`` is empty.

    Minimises the mean squared error plus ``penalty`` times the sum of squared weights.
    Features are standardised first, and constant features are dropped.
    """
    covariance_rows = covariances(df, [*features, label]).collect()
    if not covariance_rows:
        return None
    n_cols = len(features) + 1
    covariance = np.zeros((n_cols, n_cols))
    mean = np.zeros(n_cols)
    has_variance = np.zeros(n_cols, bool)
    for row in covariance_rows:
        covariance[row.a, row.b] = row.covariance
        mean[row.a], has_variance[row.a] = row.mean, row.varies

    (selected,) = np.nonzero(has_variance[:-1])
    scale = np.sqrt(covariance.diagonal()[selected])
    system = covariance[np.ix_(selected, selected)] / np.outer(
        scale, scale
    ) + penalty * np.eye(len(selected))
    weights = np.linalg.solve(system, covariance[selected, -1] / scale)
    return RidgeModel(
        float(mean[-1]),
        tuple(features[index] for index in selected),
        *(tuple(values.tolist()) for values in (mean[selected], scale, weights)),
    )


def fit_ridge_per_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit one ridge regression per group, without scaling the features.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared weights. Returns
    ``n_rows``, ``intercept`` and the ``weights`` array. Each group is partially aggregated to its
    covariances before the shuffle, so large groups do not cause skew.
    """
    n_features = len(features)

    @F.arrow_udf("array<double>")
    def solve_normal_equations(cross_products: pa.Array) -> pa.Array:
        systems = to_matrix(cross_products).T.reshape(-1, n_features, n_features + 1)
        weights = np.linalg.solve(
            systems[:, :, :n_features] + penalty * np.eye(n_features),
            systems[:, :, n_features:],
        )
        return from_matrix(weights[:, :, 0].T)

    cross_products = [
        F.covar_pop(a, b) * F.count("*") for a in features for b in (*features, label)
    ]
    mean_offset = sum(
        F.col("weights")[index] * F.col("means")[index] for index in range(n_features)
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*map(F.avg, (*features, label))).alias("means"),
            F.array(*cross_products).alias("products"),
        )
        .withColumn("weights", solve_normal_equations("products"))
        .select(
            *keys,
            "n_rows",
            (F.col("means")[n_features] - mean_offset).alias("intercept"),
            "weights",
        )
    )


def group_prediction(features: Sequence[str]) -> Column:
    """Return the prediction expression for rows joined to the output of ``fit_ridge_per_group``."""
    terms = (
        F.col("weights")[index] * F.col(name) for index, name in enumerate(features)
    )
    return sum(terms, F.col("intercept"))
