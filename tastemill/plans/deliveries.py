"""Write catalog and synopsis rows as daily snapshot files for ingestion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.sampling import build_cumulative_snapshots
from tastemill.runtime import run_concurrently
from tastemill.sources.drops import CATALOG, SYNOPSES, write_drops, write_empty_drops
from tastemill.sources.files import HadoopFileSystem


def deliver_snapshots(
    catalog_lines: DataFrame, synopsis_lines: DataFrame, folder: str
) -> dict[date, str]:
    """Write catalog and synopsis files for every date with rows in either feed, and return the synopsis paths."""
    spark = catalog_lines.sparkSession
    catalog_paths, synopsis_paths = run_concurrently(
        spark,
        lambda: write_drops(catalog_lines, CATALOG, folder),
        lambda: write_drops(synopsis_lines, SYNOPSES, folder),
    )
    write_empty_drops(
        spark, CATALOG, folder, synopsis_paths.keys() - catalog_paths.keys()
    )
    write_empty_drops(
        spark, SYNOPSES, folder, catalog_paths.keys() - synopsis_paths.keys()
    )
    return {
        day: f"{folder}/{SYNOPSES.file_name(day)}"
        for day in sorted({*catalog_paths, *synopsis_paths})
    }


def replay_snapshots(
    catalog_lines: DataFrame, synopsis_lines: DataFrame, events: DataFrame, folder: str
) -> None:
    """Write the snapshots listed in a notification log, with modification times that reproduce their arrival order."""
    spark = events.sparkSession
    event_keys = events.select(
        "event_time", F.explode("records.object_key").alias("key")
    )
    # One row per calendar day.
    arrivals = event_keys.groupBy(SYNOPSES.date_in("key").alias("day")).agg(
        F.expr("min(event_time) AS time")
    )
    days = [
        row.day
        for row in sorted(
            arrivals.dropna().collect(), key=lambda row: (row.time, row.day)
        )
    ]
    date_filter = F.col("file_date").isin(days)
    for day, path in deliver_snapshots(
        catalog_lines.filter(date_filter), synopsis_lines.filter(date_filter), folder
    ).items():
        HadoopFileSystem(spark, folder).set_modified(
            path, epoch_millis=1000 * (days.index(day) + 1)
        )


def release_catalog(
    chunked_catalog: DataFrame, folder: str, first_date: date, n_days: int
) -> DataFrame:
    """Write stored titles and their synopses as cumulative daily snapshots, and return the snapshot rows.

    ``chunked_catalog`` is the catalog with the ``row_no`` and ``chunk`` columns added by :func:`split_evenly`.
    """
    snapshots = build_cumulative_snapshots(chunked_catalog, n_days, first_date)
    lines = snapshots.withColumnsRenamed(
        {"snapshot_date": "file_date", "row_no": "line_no"}
    )
    synopses = lines.filter("synopsis != ''").selectExpr(
        "file_date",
        "line_no",
        "anime_id AS mal_id",
        "genre AS genres",
        "synopsis AS sypnopsis",
    )
    deliver_snapshots(lines, synopses, folder)
    return snapshots
