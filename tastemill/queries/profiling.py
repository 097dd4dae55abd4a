"""Descriptive statistics of active ratings: stored ratings of non-deleted titles, without deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import statistics
from tastemill.operators.ratings import count_active_ratings, approx_matrix_size
from tastemill.plans.profiling import (
    ACTIVE_RATINGS_SQL,
    RATINGS_PROFILE,
    publish_profile,
)
from tastemill.queries.inputs import (
    read_active_ratings,
    read_user_profiles,
    read_stored_tables,
)
from tastemill.sources.warehouse import Warehouse, select_from


def active_ratings(
    spark: SparkSession, folder: str, query: str = ACTIVE_RATINGS_SQL
) -> DataFrame:
    """Run a SELECT over ``ratings`` and ``catalog``. By default, return all active ratings with title attributes."""
    ratings, catalog = read_stored_tables(spark, folder)
    return select_from(spark, query, ratings=ratings, catalog=catalog)


def user_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's mean rating for each of the six title types."""
    return read_user_profiles(spark, folder)


def rating_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute equal-width histograms of ratings (10 bins) and the rated titles' episode counts (50 bins)."""
    return statistics.histograms(
        _counts(spark, folder), RATINGS_PROFILE.histograms, weight="n"
    )


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of ratings for each type, genre and episode count."""
    return statistics.category_shares(
        _counts(spark, folder), ["type", "genre", "episodes"], weight="n"
    )


def episodes_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact box plot statistics of episode counts, weighted by number of ratings."""
    return statistics.box_stats(_counts(spark, folder), ["episodes"], weight="n").drop(
        "mean"
    )


def rating_box_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact box plot statistics of ratings per title type."""
    return statistics.box_stats(
        _counts(spark, folder), ["rating"], ["type"], weight="n"
    ).drop("variable", "mean")


def rating_scatter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count ratings per (episode count, rating) and (type, rating) pair, for scatter plots."""
    return statistics.scatter_counts(
        _counts(spark, folder), "rating", ["episodes", "type"], weight="n"
    )


def rating_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson correlation matrix of episode count and rating."""
    return statistics.correlations(
        _counts(spark, folder), ["episodes", "rating"], weight="n"
    )


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of ratings and episode counts per type, using approximate quartiles."""
    ratings = read_active_ratings(spark, folder, ["type", "episodes"])
    return statistics.approx_box_stats(ratings, ["rating", "episodes"], ["type"]).drop(
        "mean"
    )


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct user, title and rated pair counts, per type and overall, to size the rating matrix."""
    return approx_matrix_size(read_active_ratings(spark, folder, ["type"]), "type")


def ratings_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish histograms, type shares, box plot statistics, scatter counts and correlations as one report."""
    return publish_profile(Warehouse.temporary(spark), active_ratings(spark, folder))


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_active_ratings(*read_stored_tables(spark, folder))
