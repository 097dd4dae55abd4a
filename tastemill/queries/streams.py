"""Queries that replay a feed through a streaming job and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.factors.model import FactorSettings
from tastemill.operators.ratings import LINE_KEY
from tastemill.operators.user_profiles import PROFILE_COLUMNS
from tastemill.plans.deliveries import replay_snapshots
from tastemill.plans.loads import read_daily_ratings
from tastemill.plans.staging import CATALOG_LINEAGE
from tastemill.plans.training import train_recommender
from tastemill.queries.inputs import (
    REPLAY_BATCHES,
    read_training_ratings,
    replay_ratings_stream,
    create_seeded_warehouse,
)
from tastemill.runtime import create_scratch_folder
from tastemill.sources.drops import SYNOPSES
from tastemill.sources.tables import read_table, read_tables
from tastemill.streaming.aggregates import (
    read_current_users,
    maintain_rating_distribution,
    maintain_user_profiles,
)
from tastemill.streaming.ingest import ingest_rating_lines, watch_drops
from tastemill.streaming.serving import request_stream, serve_requests


def stream_catalog_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the snapshots in drop event order and return the resulting catalog."""
    warehouse = create_seeded_warehouse(spark, folder)
    landing_dir = create_scratch_folder(spark)
    replay_snapshots(
        *read_tables(spark, folder, "catalog_feed", "synopsis_feed", "drop_events"),
        landing_dir,
    )
    watch_drops(warehouse, landing_dir, [SYNOPSES])
    return warehouse["catalog"].read(extra_columns=CATALOG_LINEAGE)


def stream_ratings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the ratings stream with exactly-once semantics and return the appended ratings."""
    warehouse = create_seeded_warehouse(spark, folder)
    ingest_rating_lines(warehouse, replay_ratings_stream(spark, folder))
    return read_daily_ratings(warehouse).select(
        *LINE_KEY, "rating_id", "user_id", "anime_id", "rating"
    )


def stream_user_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's type profile, seeded from the stored ratings and updated from the ratings stream."""
    warehouse = create_seeded_warehouse(spark, folder)
    maintain_user_profiles(warehouse, replay_ratings_stream(spark, folder))
    return read_current_users(warehouse["user_profile_revisions"]).select(
        "user_id", "n_ratings", *PROFILE_COLUMNS
    )


def stream_rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the ratings stream into the count and share of each rating value per day and title type."""
    warehouse = create_seeded_warehouse(spark, folder)
    maintain_rating_distribution(warehouse, replay_ratings_stream(spark, folder))
    return warehouse["rating_distribution"].read()


def stream_request_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the request stream from a single saved factor model and return the scored recommendations."""
    warehouse = create_seeded_warehouse(spark, folder)
    landing_dir = f"{create_scratch_folder(spark)}/requests"
    train_recommender(warehouse, read_training_ratings(spark, folder), FactorSettings())
    read_table(spark, folder, "reco_requests").repartitionByRange(
        REPLAY_BATCHES, "requested_at"
    ).write.parquet(landing_dir)
    serve_requests(warehouse, request_stream(spark, landing_dir, files_per_batch=1))
    return warehouse["request_answers"].read()
