"""User segmentation and title clustering queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.kmeans.fitting import elbow_scores, first_distinct, fit_from
from tastemill.operators.user_profiles import PROFILE_COLUMNS
from tastemill.plans.clustering import (
    cluster_titles,
    learned_title_features,
    segment_users,
)
from tastemill.plans.topics import build_topics
from tastemill.queries.inputs import (
    read_user_profiles,
    read_catalog_with_tokenizer,
    read_stored_tables,
)
from tastemill.runtime import materialize
from tastemill.sources.tables import read_table
from tastemill.sources.warehouse import Warehouse


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's profile and segment assignment for k = 6, 5 and 4."""
    return segment_users(Warehouse.temporary(spark), *read_stored_tables(spark, folder))


def user_elbow_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the held-out k-means cost of user profiles for k from 2 to 15, to choose the number of segments."""
    return elbow_scores(read_user_profiles(spark, folder), PROFILE_COLUMNS, "user_id")


def user_kmeans_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means to convergence, initialized with the first six distinct profiles for reproducibility."""
    profiles = materialize(read_user_profiles(spark, folder))
    model = fit_from(profiles, first_distinct(profiles, PROFILE_COLUMNS, "user_id", 6))
    return model.table(spark).withColumnsRenamed(
        {"cluster_size": "n_users", "cluster_cost": "cost"}
    )


def title_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group non-deleted titles into four clusters by type and learned synopsis topics."""
    return cluster_titles(
        _build_warehouse_with_topics(spark, folder),
        read_table(spark, folder, "stored_catalog"),
    )


def learned_title_elbow_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the held-out k-means cost of type and learned topic features for k from 2 to 15, to choose k."""
    titles, feature_cols = learned_title_features(
        _build_warehouse_with_topics(spark, folder),
        read_table(spark, folder, "stored_catalog"),
    )
    return elbow_scores(titles, feature_cols, "anime_id")


def _build_warehouse_with_topics(spark: SparkSession, folder: str) -> Warehouse:
    (titles, tokenizer), warehouse = read_catalog_with_tokenizer(
        spark, folder
    ), Warehouse.temporary(spark)
    build_topics(warehouse, titles, tokenizer.stop_words, describe=False)
    return warehouse
