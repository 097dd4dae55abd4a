"""Commands for loading and auditing warehouse data."""

from __future__ import annotations

import json
from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame

from tastemill.cli.options import add_command, add_stream_options
from tastemill.operators.feed_reports import warehouse_audit
from tastemill.plans import loads, notifications
from tastemill.plans.backfill import backfill_ratings
from tastemill.plans.compaction import ROWS_PER_FILE, compact_ratings
from tastemill.plans.replay import replay_early_ratings
from tastemill.plans.seen_lines import SeenLines
from tastemill.plans.warehouse_setup import create_warehouse, describe_table
from tastemill.runtime import small_frame
from tastemill.sources.archive import read_archive
from tastemill.sources.drops import Drop
from tastemill.sources.warehouse import Warehouse
from tastemill.streaming.ingest import (
    ingest_rating_lines,
    rating_file_stream,
    watch_drops,
)

OUTCOME_SCHEMA = "file string, outcome string, n_rows bigint"


def add_commands(subparsers) -> None:
    """Register this module's subcommands and their options."""
    parser = add_command(subparsers, create)
    parser.add_argument("--catalog", metavar="PARQUET", help="titles to start from")
    parser.add_argument("--ratings", metavar="PARQUET", help="ratings to start from")

    add_command(subparsers, load).add_argument("path")

    parser = add_command(subparsers, notify)
    parser.add_argument(
        "event_id",
        type=int,
        help="a notification that comes again under the same id is not redone",
    )
    parser.add_argument(
        "event", type=Path, help="a local file with the notification's JSON"
    )
    parser.add_argument(
        "--root", default="s3a://", help="what to put before <bucket>/<key>"
    )

    add_stream_options(add_command(subparsers, watch))
    add_stream_options(add_command(subparsers, ingest))

    add_command(subparsers, backfill).add_argument("folder")

    add_command(subparsers, replay)

    add_command(subparsers, compact).add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE
    )

    add_command(subparsers, audit)


def create(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Drop all tables and recreate the catalog and ratings tables."""
    initial_dfs = (
        warehouse.spark.read.parquet(path) if path else None
        for path in (args.catalog, args.ratings)
    )
    create_warehouse(warehouse, *initial_dfs)
    return describe_table(warehouse, "catalog").union(
        describe_table(warehouse, "ratings")
    )


def load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load a ratings file, the snapshot that a synopsis file belongs to, or all file drops in a folder."""
    if drop := Drop.at(args.path.rstrip("/")):
        loader = loads.load_snapshot if drop.is_snapshot else loads.load_ratings
        results = {drop.name: loader(warehouse, drop.path)}
    else:
        results = loads.load_drops(warehouse, args.path.rstrip("/"))
    return small_frame(
        warehouse.spark,
        [(name, *result) for name, result in results.items()],
        OUTCOME_SCHEMA,
    )


def notify(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the files referenced by an S3 event notification."""
    event = notifications.Notification.from_s3_event(
        args.event_id, json.loads(args.event.read_text())
    )
    results = notifications.handle_notification(
        warehouse, event, notifications.make_path_resolver(args.root)
    )
    outcomes = [
        (key, *result) for (_, key), result in zip(event.records, results, strict=True)
    ]
    return small_frame(warehouse.spark, outcomes, OUTCOME_SCHEMA)


def watch(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Watch a folder and load file drops as they arrive."""
    watch_drops(warehouse, args.folder, every=args.every).awaitTermination()
    return loads.get_loaded_files(warehouse)


def ingest(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Deduplicate and append ratings from a source that splits each day into batches and may resend records."""
    ingest_rating_lines(
        warehouse, rating_file_stream(warehouse.spark, args.folder), args.every
    ).awaitTermination()
    return SeenLines(warehouse, "ratings").pieces()


def backfill(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Backfill ratings from all unprocessed archive files under a folder."""
    n_appended = backfill_ratings(warehouse, read_archive(warehouse.spark, args.folder))
    return small_frame(warehouse.spark, [(n_appended,)], "n_appended bigint")


def replay(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Append quarantined ratings whose title is now in the catalog, and report counts by file date."""
    return (
        replay_early_ratings(warehouse)
        .groupBy("file_date")
        .count()
        .toDF("file_date", "n_appended")
    )


def compact(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Compact each month's small ratings files. Must not run concurrently with a load or stream."""
    return compact_ratings(warehouse, args.rows_per_file)


def audit(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Count stored rows with constraint violations or anomalies."""
    return warehouse_audit(warehouse["catalog"].read(), warehouse["ratings"].read())
