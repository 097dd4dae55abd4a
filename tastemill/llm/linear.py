"""Logistic regression on hard or soft labels, using MLlib for DataFrames and NumPy for small aggregated counts."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tastemill.runtime import materialize, get_parallelism

MAX_ITERATIONS = 50


class LinearModel(NamedTuple):
    """A model with logit ``intercept + weights . features``. ``base_rate`` is the fraction of positive examples."""

    weights: np.ndarray
    intercept: float
    base_rate: float


def log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def sparse_examples(df: DataFrame, n_features: int) -> DataFrame:
    """Materialise ascending ``indices``, ``values`` and ``target`` as examples, using VectorUDT's Parquet layout."""
    vector_expr = f"named_struct('type', 0Y, 'size', {n_features}, 'indices', indices, 'values', `values`) AS features"
    schema = StructType(
        [StructField("features", VectorUDT()), StructField("target", DoubleType())]
    )
    return materialize(df.selectExpr(vector_expr, "target"), read_as=schema)


def fit_logistic(
    examples: DataFrame, n_features: int, penalty: float, standardise: bool
) -> LinearModel:
    """Fit materialised ``features`` to ``target``, the probability of label 1, with prior precision ``penalty``.

    If thresholding ``target`` at 0.5 does not give both classes, return a constant model that predicts the base rate.
    """
    n_rows, target_sum, n_positive = examples.agg(
        F.count("*"), F.sum("target"), F.count_if(F.col("target") > 0.5)
    ).first()
    base_rate = ((target_sum or 0) + 1) / (n_rows + 2)
    if n_positive in (0, n_rows):
        return LinearModel(np.zeros(n_features), log_odds(base_rate), base_rate)
    weighted_df = examples.selectExpr(
        "features", "stack(2, 1D, target, 0D, 1 - target) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty / n_rows,
        standardization=standardise,
        maxIter=MAX_ITERATIONS,
        tol=1e-5,
    )
    model = estimator.fit(
        weighted_df.filter("weight > 0").coalesce(
            get_parallelism(examples.sparkSession)
        )
    )
    return LinearModel(model.coefficients.toArray(), model.intercept, base_rate)


def fit_binomial_logistic(
    row_ids: np.ndarray,
    feature_ids: np.ndarray,
    n_positive: np.ndarray,
    n_trials: np.ndarray,
    prior_means: np.ndarray,
    prior_stds: np.ndarray,
) -> np.ndarray:
    """Return the maximum a posteriori weights under Gaussian priors, using the Newton conjugate gradient method.

    ``row_ids`` and ``feature_ids`` index a sparse design matrix. Each row has ``n_positive`` positives in ``n_trials``.
    """

    def matvec(scaled_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            row_ids, (scaled_weights * prior_stds)[feature_ids], len(n_trials)
        )

    def rmatvec(row_values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(feature_ids, row_values[row_ids], len(prior_means)) * prior_stds
        )

    def compute_loss(candidate: np.ndarray) -> float:
        logits = prior_logits + matvec(candidate)
        return (
            n_trials * np.logaddexp(0, logits) - n_positive * logits
        ).sum() + candidate @ candidate / 2

    prior_logits = matvec(prior_means / prior_stds)
    scaled_delta = np.zeros(len(prior_means))
    for _ in range(MAX_ITERATIONS):
        probabilities = logistic(prior_logits + matvec(scaled_delta))
        step = np.zeros(len(prior_means))
        residual = rmatvec(n_positive - n_trials * probabilities) - scaled_delta
        direction, norm_sq = residual, residual @ residual
        for _ in range(MAX_ITERATIONS):
            if norm_sq < 1e-12:
                break
            hessian_product = (
                rmatvec(
                    n_trials * probabilities * (1 - probabilities) * matvec(direction)
                )
                + direction
            )
            step_size = norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / norm_sq * direction
            norm_sq = residual @ residual
        while compute_loss(scaled_delta + step) > compute_loss(scaled_delta):
            step /= 2
        scaled_delta += step
        if np.abs(step).max() < 1e-7:
            break
    return prior_means + scaled_delta * prior_stds
