"""Compact the small appends that batch and streaming loads leave in the ratings table, so scans open fewer files."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame

from tastemill.plans.seen_lines import LINE_LINEAGE, LINE_ORDER
from tastemill.plans.staging import next_rating_id
from tastemill.runtime import small_frame
from tastemill.sources.warehouse import Commit, Table, Warehouse

ROWS_PER_FILE = 10_000_000
REPORT_SCHEMA = "month string, n_appends int, n_rows bigint"


def compact_ratings(
    warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact each month's appends of fewer than ``rows_per_file`` rows into one commit, and return a report.

    Rows, ids and the tracking of loaded files and lines are preserved, and larger appends are not read. Each month is
    committed separately, so an interrupted run can be resumed. Like a load, this must be the table's only writer.
    """
    ratings, report_rows = warehouse["ratings"], []
    for month, appends in sorted(_find_small_appends(ratings, rows_per_file).items()):
        if len(appends) == 1:
            continue
        n_rows = sum(append.facts["n_accepted"] for append in appends)
        dates = sorted({day for append in appends for day in append.facts["dates"]})
        # This sort order lets later duplicate checks skip the row groups of all other days.
        partitioned = ratings.read(appends, LINE_LINEAGE).repartitionByRange(
            -(-n_rows // rows_per_file), *LINE_ORDER
        )
        metadata = {
            "dates": dates,
            "n_accepted": n_rows,
            "next_id": next_rating_id(ratings),
        }
        ratings.merge(
            appends, partitioned.sortWithinPartitions(*LINE_ORDER), **metadata
        )
        report_rows.append((month, len(appends), n_rows))
    return small_frame(warehouse.spark, report_rows, REPORT_SCHEMA)


def _find_small_appends(ratings: Table, rows_per_file: int) -> dict[str, list[Commit]]:
    """Return the small appends from daily files, grouped by the month of their latest date."""
    by_month = defaultdict(list)
    for commit in ratings.current():
        if (
            commit.folder
            and "dates" in commit.facts
            and commit.facts["n_accepted"] < rows_per_file
        ):
            by_month[max(commit.facts["dates"]).rpartition("-")[0]].append(commit)
    return by_month
