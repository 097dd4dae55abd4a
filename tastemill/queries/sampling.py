"""Sampling, splitting and daily batching queries over the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import ratings, sampling
from tastemill.plans.deliveries import release_catalog
from tastemill.queries.inputs import read_active_ratings, read_stored_tables
from tastemill.runtime import create_scratch_folder
from tastemill.sources.tables import read_table

TUNING_SAMPLE_SIZE = 16_598
RELEASE_START = date(2024, 5, 1)
RELEASE_DAYS = 7


def tuning_sample(
    spark: SparkSession, folder: str, size: int = TUNING_SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a reproducible, exact-size uniform sample of the active ratings."""
    return sampling.sample_exactly(
        read_active_ratings(spark, folder), ["rating_id"], size, seed
    )


def ratings_holdout_split(
    spark: SparkSession, folder: str, test_share: float = 0.2, seed: int = 0
) -> DataFrame:
    """Randomly split the active ratings into training and test sets of exact sizes."""
    return sampling.holdout_split(
        read_active_ratings(spark, folder), ["rating_id"], test_share, seed
    )


def ratings_shuffled_folds(
    spark: SparkSession, folder: str, n_folds: int = 5, seed: int = 0
) -> DataFrame:
    """Randomly assign the active ratings to cross-validation folds of exact sizes."""
    return sampling.assign_random_folds(
        read_active_ratings(spark, folder), ["rating_id"], n_folds, seed
    )


def ratings_equal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Number the stored ratings in key order and split them into seven contiguous chunks."""
    rating_ids = read_table(spark, folder, "stored_ratings").select("rating_id")
    return sampling.split_evenly(rating_ids, ["rating_id"], RELEASE_DAYS)


def cumulative_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return seven cumulative daily snapshots of the catalog, and also write them as CSV drops."""
    batched_titles = _assign_release_batches(
        read_table(spark, folder, "stored_catalog")
    )
    snapshots = release_catalog(
        batched_titles, create_scratch_folder(spark), RELEASE_START, RELEASE_DAYS
    )
    return snapshots.selectExpr(
        "snapshot_date", "anime_id", "chunk", "name", "synopsis != '' AS has_synopsis"
    )


def ratings_quota_batches(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Sample seven disjoint daily batches of ratings, each limited to titles released on or before that day."""
    stored_ratings, titles = read_stored_tables(spark, folder)
    batched_titles = _assign_release_batches(titles.select("anime_id"))
    return sampling.assign_quota_batches(
        stored_ratings.select("rating_id", "anime_id"),
        batched_titles,
        RELEASE_DAYS,
        seed,
    )


def rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average rating per user and title, with the large ids mapped to dense indexes."""
    return ratings.build_rating_matrix(read_active_ratings(spark, folder))


def _assign_release_batches(titles: DataFrame) -> DataFrame:
    """Split titles evenly into daily release batches, ordered by id."""
    return sampling.split_evenly(titles, ["anime_id"], RELEASE_DAYS)
