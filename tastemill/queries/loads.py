"""Queries that create and load a warehouse and return its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.constraints import RATINGS_TABLE
from tastemill.operators.skew import lookup
from tastemill.operators.user_profiles import build_type_profiles
from tastemill.plans.backfill import (
    RECORD_KEY,
    backfill_ratings,
    read_backfilled_ratings,
)
from tastemill.plans.loads import load_drops, get_loaded_files, read_daily_ratings
from tastemill.plans.notifications import (
    get_file_ledger,
    handle_notifications,
    iter_notifications_by_time,
)
from tastemill.plans.replay import replay_early_ratings
from tastemill.plans.warehouse_setup import create_warehouse, describe_table
from tastemill.queries.inputs import (
    create_drop_folder,
    read_stored_tables,
    create_seeded_warehouse,
)
from tastemill.sources.tables import read_repartitioned, read_table
from tastemill.sources.warehouse import Warehouse


def warehouse_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create and populate both warehouse tables, then return each column's definition and non-null count."""
    ratings, catalog = read_stored_tables(spark, folder)
    warehouse = create_warehouse(Warehouse.temporary(spark), catalog, ratings)
    return describe_table(warehouse, "catalog").union(
        describe_table(warehouse, "ratings")
    )


def catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, validate and merge the daily snapshots, oldest first, and return the resulting catalog."""
    return _build_loaded_warehouse(spark, folder, ratings=False)["catalog"].read()


def ratings_load(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each daily ratings file against the stored catalog, append it, and return the ratings table."""
    return _build_loaded_warehouse(spark, folder, snapshots=False)["ratings"].read()


def daily_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run both daily loads and return the appended ratings with their source line and title's final deleted flag."""
    warehouse = _build_loaded_warehouse(spark, folder)
    return lookup(
        read_daily_ratings(warehouse), warehouse["catalog"].read(), "anime_id"
    ).selectExpr(
        "rating_id",
        "file_date",
        "line_no",
        "user_id",
        "anime_id",
        "rating",
        "deleted AS title_deleted",
    )


def daily_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily loads and return the accepted and quarantined row counts per drop."""
    return get_loaded_files(_build_loaded_warehouse(spark, folder))


def early_ratings_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay ratings that the daily load quarantined for arriving before their title, and return those appended."""
    return replay_early_ratings(_build_loaded_warehouse(spark, folder)).drop("piece")


def refreshed_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild user type profiles after the daily loads. Old ratings use their title's current type and deleted flag."""
    warehouse = _build_loaded_warehouse(spark, folder)
    return build_type_profiles(warehouse["ratings"].read(), warehouse["catalog"].read())


def event_driven_load(spark: SparkSession, folder: str) -> DataFrame:
    """Process file notifications in event-time order and return the ledger of per-file outcomes."""
    warehouse = create_seeded_warehouse(spark, folder)
    drop_folder = create_drop_folder(spark, folder)
    notifications = iter_notifications_by_time(read_table(spark, folder, "drop_events"))
    handle_notifications(
        warehouse,
        notifications,
        lambda _, key: f"{drop_folder}/{key.rpartition('/')[2]}",
    )
    return get_file_ledger(warehouse).read()


def archive_ratings_load(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill from the archived CSV files and return the appended ratings with their source file and record."""
    warehouse = create_seeded_warehouse(spark, folder)
    backfill_ratings(warehouse, read_repartitioned(spark, folder, "archive_files"))
    return read_backfilled_ratings(warehouse).select(*RECORD_KEY, *RATINGS_TABLE.names)


def _build_loaded_warehouse(
    spark: SparkSession, folder: str, snapshots: bool = True, ratings: bool = True
) -> Warehouse:
    warehouse = create_seeded_warehouse(spark, folder)
    load_drops(warehouse, create_drop_folder(spark, folder, snapshots, ratings))
    return warehouse
