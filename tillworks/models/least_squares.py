"""Ordinary least squares, using a single solver regardless of the number of features.

A visit has at most one non-zero feature per input, so the normal equations are sparse. Spark sums their
non-zero entries in one aggregation, and the conjugate gradient method solves them without a dense matrix.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from tillworks.functions.arrays import array_literal
from tillworks.models.exchange import build_model_metadata, build_spark_model
from tillworks.models.training import TrainingSet

TOLERANCE = 1e-13


def fit(training: TrainingSet) -> LinearRegressionModel:
    """Fit a least-squares model with an intercept, using the minimum-norm solution if features are collinear."""
    features = training.encoding.varying().features
    means = np.array([feature.mean / feature.std for feature in features])
    # Numeric features are dense, so centre them per row. Centre indicators after aggregation to keep the matrix sparse.
    is_numeric = np.array([feature.level is None for feature in features], bool)
    indicator_means = np.where(is_numeric, 0, means)
    n_features = len(features)

    vector = F.unwrap_udt("features")
    numeric_means = array_literal((means - indicator_means).tolist(), "double")
    entries = F.zip_with(
        vector["indices"],
        vector["values"],
        lambda index, value: F.struct(index, value - numeric_means[index]),
    )
    centred_label_sum = F.col("items") - F.col("visits") * training.mean_label
    sums = (
        training.cells.select(
            "visits", centred_label_sum.alias("surplus"), entries.alias("entries")
        )
        .select("*", F.inline("entries").alias("row", "x"))
        .select("*", F.inline("entries").alias("column", "y"))
        .groupBy("row", "column")
        .agg(
            F.sum(F.col("visits") * F.col("x") * F.col("y")),
            F.sum(F.col("surplus") * F.col("x")),
        )
    )
    sums = sums.toArrow().sort_by([("row", "ascending"), ("column", "ascending")])
    rows, columns, xtx, xty = (column.to_numpy() for column in sums.columns)

    def covariance_matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            rows, xtx * weights[columns], n_features
        ) / training.visits - indicator_means * (indicator_means @ weights)

    weights = conjugate_gradients(
        covariance_matvec, xty[rows == columns] / training.visits
    )
    spark = training.cells.sparkSession
    parameters = spark.range(0, 1, 1, 1).select(
        F.lit(float(training.mean_label - means @ weights)).alias("intercept"),
        array_to_vector(array_literal(weights.tolist() or [0.0], "double")).alias(
            "coefficients"
        ),
        F.lit(1.0).alias("scale"),
    )
    metadata = build_model_metadata(spark, LinearRegressionModel, {})
    return build_spark_model(
        spark, LinearRegressionModel, metadata, {"data": parameters}
    )


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm solution of ``matvec(x) = rhs`` for a positive semi-definite matrix with unit diagonal."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    threshold = TOLERANCE * max(np.linalg.norm(rhs), 1)
    for _ in range(100 * len(rhs) + 1):
        if np.linalg.norm(residual) <= threshold:
            return solution
        product = matvec(direction)
        squared_norm = residual @ residual
        step = squared_norm / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = residual + residual @ residual / squared_norm * direction
    raise ArithmeticError(
        f"Least squares didn't converge; the residual is {np.linalg.norm(residual):.1e}"
    )
