"""Schemas and readers for the Parquet input tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.runtime import get_parallelism
from tastemill.sources.files import HadoopFileSystem

SCHEMAS = {
    # Initial warehouse state, before any drops are loaded.
    "stored_catalog": (
        "anime_id bigint, name string, genre string, type string, episodes smallint, synopsis string, deleted boolean"
    ),
    "stored_ratings": "rating_id bigint, user_id bigint, anime_id bigint, rating int",
    # Parsed records from the daily files. Retries may produce duplicate (file_date, line_no) keys.
    "catalog_feed": (
        "file_date date, line_no bigint, anime_id bigint, name string, genre string, type string, episodes string"
    ),
    "synopsis_feed": "file_date date, line_no bigint, mal_id bigint, genres string, sypnopsis string",
    "ratings_feed": "file_date date, line_no bigint, user_id bigint, anime_id bigint, rating int",
    # Archived drops as raw text, one row per file.
    "archive_files": "object_key string, body string",
    # Storage event notifications for the daily files.
    "drop_events": (
        "event_id bigint, event_time timestamp, records array<struct<bucket_name: string, object_key: string>>"
    ),
    "reco_requests": "request_id bigint, requested_at timestamp, user_id bigint, num_recos int, rating_threshold int",
    "stop_words": "word string",
}

ROW_GROUP_BYTES = 128 << 20
MIN_BYTES_PER_TASK = 128 << 10


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it if needed.

    A scan uses at most one task per row group, so a table too small to saturate the cluster is repartitioned.
    """
    df = read_table(spark, folder, name)
    size_bytes = HadoopFileSystem(spark, folder).size(table_path(folder, name))
    n_tasks = min(get_parallelism(spark), size_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks) if n_tasks > 1 + size_bytes // ROW_GROUP_BYTES else df
    )
