"""Similarity measures, defined once for both Spark columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import round_nine_decimals

# Added to a denominator so that 0/0 evaluates to 0 without changing any other quotient.
_EPSILON = 1e-300


class SimilarityMeasure(NamedTuple):
    """A measure defined by the ``terms`` to sum over co-ratings and a ``formula`` applied to the count and sums."""

    terms: Callable
    formula: Callable


def _pearson(n, x, y, xy, xx, yy):
    """Return the Pearson correlation over shared vias, or 0 if either variance is zero within rounding error."""
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    has_variance = (scaled_var_x > 1e-12 * n * xx) & (scaled_var_y > 1e-12 * n * yy)
    if isinstance(has_variance, Column):
        return F.when(
            has_variance, (n * xy - x * y) / F.sqrt(scaled_var_x * scaled_var_y)
        ).otherwise(0.0)
    return (
        has_variance
        * (n * xy - x * y)
        / np.sqrt(np.where(has_variance, scaled_var_x * scaled_var_y, 1))
    )


MEASURES = {
    "msd": SimilarityMeasure(
        lambda x, y: [(x - y) * (x - y)], lambda n, sum_sq_diff: n / (n + sum_sq_diff)
    ),
    "cosine": SimilarityMeasure(
        lambda x, y: [x * y, x * x, y * y],
        lambda n, xy, xx, yy: xy / ((xx * yy) ** 0.5 + _EPSILON),
    ),
    "pearson": SimilarityMeasure(lambda x, y: [x, y, x * y, x * x, y * y], _pearson),
}
# Measures compared by default in reports and grid searches.
DEFAULT_MEASURES = ("msd", "cosine")


def validate_measures(measures: Sequence[str]) -> None:
    if unknown := set(measures) - set(MEASURES):
        raise ValueError(
            f"unknown similarity measures {sorted(unknown)}; choose from {list(MEASURES)}"
        )


def build_similarity_terms(
    subject_rating: Column, neighbour_rating: Column, measures: Sequence[str]
) -> dict[str, Column]:
    """Return one via's contribution to each pair sum, keyed by sum name. All are null if either rating is null."""
    terms = {
        f"{name}_{i}": term
        for name in measures
        for i, term in enumerate(MEASURES[name].terms(subject_rating, neighbour_rating))
    }
    return {
        name: F.when((subject_rating + neighbour_rating).isNotNull(), term)
        for name, term in {"n_common": 1, **terms}.items()
    }


def aggregate_pair_sums(co_ratings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the terms for each pair, given one ``(subject, neighbour, rating, their_rating)`` row per shared via."""
    terms = build_similarity_terms(F.col("rating"), F.col("their_rating"), measures)
    return co_ratings.groupBy("subject", "neighbour").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )


def with_similarity(
    pair_sums: DataFrame, measures: Sequence[str], min_support: int = 1
) -> DataFrame:
    """Explode each row of pair sums into one row per ``measure``, with its ``similarity`` rounded to nine decimals."""

    def build_similarity_struct(name: str) -> Column:
        sum_columns = (
            F.col(column)
            for column in pair_sums.columns
            if column.startswith(f"{name}_")
        )
        similarity = round_nine_decimals(
            MEASURES[name].formula(F.col("n_common"), *sum_columns)
        )
        similarity = F.when(F.col("n_common") >= min_support, similarity).otherwise(0.0)
        return F.struct(F.lit(name).alias("measure"), similarity.alias("similarity"))

    return pair_sums.select(
        "*", F.inline(F.array(*map(build_similarity_struct, measures)))
    )


def compute_similarities(
    co_ratings: DataFrame, measures: Sequence[str], min_support: int = 1
) -> DataFrame:
    """Return ``(subject, neighbour, n_common, measure, similarity)`` from the input of :func:`aggregate_pair_sums`."""
    similarities = with_similarity(
        aggregate_pair_sums(co_ratings, measures), measures, min_support
    )
    return similarities.select(
        "subject", "neighbour", "n_common", "measure", "similarity"
    )


def neighbour_sort_order() -> list[Column]:
    """Return the sort order for a subject's neighbours: similarity descending, then id ascending."""
    return [F.desc("similarity"), F.asc("neighbour")]
