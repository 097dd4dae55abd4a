"""Input readers and setup helpers shared by several queries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.corpus import Tokenizer
from tastemill.operators.ratings import filter_active_ratings, aggregate_rating_pairs
from tastemill.operators.skew import hint_shuffle_hash
from tastemill.operators.user_profiles import build_type_profiles
from tastemill.plans.deliveries import deliver_snapshots
from tastemill.plans.warehouse_setup import create_warehouse
from tastemill.runtime import materialize, create_scratch_folder, run_concurrently
from tastemill.sources.drops import RATINGS, write_drops
from tastemill.sources.files import HadoopFileSystem
from tastemill.sources.tables import (
    read_repartitioned,
    read_table,
    read_tables,
    table_path,
)
from tastemill.sources.warehouse import Warehouse
from tastemill.streaming.ingest import rating_file_stream

# Number of micro-batches used to replay a feed. Does not affect results.
REPLAY_BATCHES = 2


def read_stored_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the stored ratings and catalog tables, in that order."""
    return read_tables(spark, folder, "stored_ratings", "stored_catalog")


def read_active_ratings(
    spark: SparkSession, folder: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Read the stored ratings of non-deleted titles, including duplicate user-title pairs."""
    return filter_active_ratings(*read_stored_tables(spark, folder), attributes)


def read_training_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the active ratings, repartitioned across the cluster for iterative jobs."""
    return filter_active_ratings(
        read_repartitioned(spark, folder, "stored_ratings"),
        read_table(spark, folder, "stored_catalog"),
    )


def read_rating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Average the active ratings per user and title and materialize the result."""
    ratings, catalog = read_stored_tables(spark, folder)
    active_ratings = filter_active_ratings(
        ratings, hint_shuffle_hash(catalog, catalog.count())
    )
    return materialize(
        aggregate_rating_pairs(active_ratings, ratings.count()).drop("n_ratings")
    )


def read_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's mean active rating per title type."""
    return build_type_profiles(*read_stored_tables(spark, folder)).drop("n_ratings")


def read_catalog_with_tokenizer(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Tokenizer]:
    """Return the full catalog and a tokenizer for its synopses."""
    return read_repartitioned(spark, folder, "stored_catalog"), Tokenizer(
        read_table(spark, folder, "stop_words")
    )


def create_seeded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a temporary warehouse seeded with the stored tables, without copying their files."""
    paths = (table_path(folder, name) for name in ("stored_catalog", "stored_ratings"))
    return create_warehouse(Warehouse.temporary(spark), *paths)


def create_drop_folder(
    spark: SparkSession,
    folder: str,
    include_snapshots: bool = True,
    include_ratings: bool = True,
) -> str:
    """Write the feeds to a new folder as daily CSV drops and return its path."""
    drop_folder = create_scratch_folder(spark)
    write_tasks = []
    if include_snapshots:
        feeds = read_tables(spark, folder, "catalog_feed", "synopsis_feed")
        write_tasks.append(lambda: deliver_snapshots(*feeds, drop_folder))
    if include_ratings:
        write_tasks.append(
            lambda: write_drops(
                read_table(spark, folder, "ratings_feed"), RATINGS, drop_folder
            )
        )
    run_concurrently(spark, *write_tasks)
    return drop_folder


def replay_ratings_stream(
    spark: SparkSession, folder: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Write the ratings feed as CSV drops and stream them in about ``n_batches`` micro-batches."""
    landing_folder = create_scratch_folder(spark)
    drop_paths = write_drops(
        read_table(spark, folder, "ratings_feed"), RATINGS, landing_folder
    )
    n_files = sum(
        len(HadoopFileSystem(spark, path).names(path)) for path in drop_paths.values()
    )
    return rating_file_stream(spark, landing_folder, math.ceil(n_files / n_batches))
