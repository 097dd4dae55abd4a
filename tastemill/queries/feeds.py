"""Queries that parse, clean, export and report on the raw feeds without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import feed_reports
from tastemill.operators.catalog import prepare_snapshots
from tastemill.runtime import create_scratch_folder
from tastemill.sources import archive
from tastemill.sources.drops import CATALOG, SYNOPSES, read_dated_csv, write_dated_csv
from tastemill.sources.tables import read_repartitioned, read_tables
from tastemill.sources.warehouse import Warehouse


def csv_catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all archived catalog files, logging skipped files and records to ``archive_faults`` with the reason."""
    files = read_repartitioned(spark, folder, "archive_files")
    errors = archive.find_unusable_files(files, CATALOG).union(
        archive.find_extra_field_records(files, CATALOG)
    )
    Warehouse.temporary(spark).publish("archive_faults", errors)
    return archive.scan_catalog(files)


def csv_paired_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Join archived titles to the synopses in their paired file, logging unpaired files to ``archive_faults``."""
    files = read_repartitioned(spark, folder, "archive_files")
    errors = archive.find_unusable_files(files, SYNOPSES).union(
        archive.find_unpaired_files(files)
    )
    Warehouse.temporary(spark).publish("archive_faults", errors)
    return archive.scan_paired(files)


def csv_ratings_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all archived ratings files into typed records, flagging malformed ones."""
    return archive.scan_ratings(read_repartitioned(spark, folder, "archive_files"))


def archive_fault_report(spark: SparkSession, folder: str) -> DataFrame:
    """List the archived files and records that scans skip, with the reason, so suppliers can resend them."""
    return archive.find_scan_errors(read_repartitioned(spark, folder, "archive_files"))


def synopsis_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each day's synopses of titles in that day's snapshot as dated CSV and read them back."""
    synopses = feed_reports.filter_to_listed_titles(
        *read_tables(spark, folder, "synopsis_feed", "catalog_feed"), "mal_id"
    )
    return _round_trip_csv(synopses)


def ratings_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each day's ratings of titles in that day's snapshot as dated CSV and read them back."""
    ratings = feed_reports.filter_to_listed_titles(
        *read_tables(spark, folder, "ratings_feed", "catalog_feed")
    )
    return _round_trip_csv(ratings.drop("line_no"))


def catalog_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and deduplicate all snapshots into one catalog row per date and title."""
    prepared = prepare_snapshots(
        *read_tables(spark, folder, "catalog_feed", "synopsis_feed")
    )
    return prepared.drop("line_no", "bad_episodes", "extra_fields")


def snapshot_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each title's change per snapshot as an insert, update, restore or soft delete."""
    return feed_reports.detect_key_changes(
        *read_tables(spark, folder, "catalog_feed", "stored_catalog")
    )


def catalog_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that would violate each warehouse constraint, per snapshot."""
    return feed_reports.constraint_report(
        *read_tables(spark, folder, "catalog_feed", "synopsis_feed")
    )


def ratings_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the accepted and rejected lines in each ratings file, broken down by rejection reason."""
    return feed_reports.reject_report(
        *read_tables(spark, folder, "ratings_feed", "stored_catalog")
    )


def warehouse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count constraint violations and data quality warnings in the stored tables, per rule."""
    return feed_reports.warehouse_audit(
        *read_tables(spark, folder, "stored_catalog", "stored_ratings")
    )


def synopsis_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count titles with a usable synopsis and synopses with no matching title, per snapshot."""
    return feed_reports.synopsis_coverage(
        *read_tables(spark, folder, "catalog_feed", "synopsis_feed")
    )


def early_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid ratings that the daily load rejects because they arrive before their title."""
    return feed_reports.find_early_ratings(
        *read_tables(spark, folder, "ratings_feed", "catalog_feed", "stored_catalog")
    )


def soft_delete_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles that the latest snapshot would soft-delete or restore, with rating and user counts."""
    tables = read_tables(
        spark, folder, "catalog_feed", "stored_catalog", "stored_ratings"
    )
    return feed_reports.soft_delete_impact(*tables)


def _round_trip_csv(df: DataFrame) -> DataFrame:
    export_folder = create_scratch_folder(df.sparkSession)
    write_dated_csv(df, export_folder)
    return read_dated_csv(df.sparkSession, export_folder, df.schema.toDDL()).select(
        *df.columns
    )
