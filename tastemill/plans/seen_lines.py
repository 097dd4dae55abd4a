"""Track the rating lines a table has ingested, so that out-of-order and repeated deliveries are safe.

A line is identified by its date and ``line_no`` if its file covers the whole day or includes that column. Any other
line is identified by its date, its part file name (``piece``) and its position in that file. The former are
deduplicated against the stored rows for their dates. For the latter, a ledger tracks how many records have been read
from each part file, so the cost of ingesting one does not depend on how much data is already stored for its date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.ratings import LINE_KEY, deduplicate_lines
from tastemill.operators.skew import lookup
from tastemill.runtime import small_frame
from tastemill.sources.warehouse import Commit, Table, Warehouse

PIECE_KEY = ["file_date", "piece"]
# Sort order for assigning ids within a load.
LINE_ORDER = [*PIECE_KEY, "line_no"]

# Lineage columns written alongside the data columns.
LINE_LINEAGE = "file_date date, line_no bigint, piece string"
LEDGER_SCHEMA = "file_date date, piece string, n_records bigint"


class SeenLines:
    """Deduplication state for table ``name``, whose commits record their ``dates``. The ledger is ``<name>_pieces``."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._table = warehouse[name]
        self._ledger = warehouse[f"{name}_pieces"]

    def unseen(self, lines: DataFrame, dates: Sequence[date]) -> DataFrame:
        """Return the distinct new lines, including any appended to a known part file.

        Only commits for ``dates`` are read.
        """
        numbered_lines, part_file_lines = (
            deduplicate_lines(lines.filter(condition))
            for condition in ("piece IS NULL", "piece IS NOT NULL")
        )
        if commits := _get_commits_for_dates(self._table, dates):
            existing = self._table.read(commits, LINE_LINEAGE).filter(
                F.col("file_date").isin(*dates) & F.isnull("piece")
            )
            numbered_lines = numbered_lines.join(existing, LINE_KEY, "left_anti")
        unread_lines = lookup(
            part_file_lines, self.pieces(dates), PIECE_KEY, "left"
        ).filter("line_no > coalesce(n_records, 0)")
        return numbered_lines.unionByName(unread_lines.drop("n_records"))

    def not_stored(self, lines: DataFrame, dates: Sequence[date]) -> DataFrame:
        """Return the lines for ``dates`` that are not in the table, whether or not their part file has been read."""
        existing = self._table.read(
            _get_commits_for_dates(self._table, dates), LINE_LINEAGE
        ).filter(F.col("file_date").isin(*dates))
        return lookup(
            lines,
            existing.select(*LINE_ORDER),
            LINE_ORDER,
            "left_anti",
            match_nulls=True,
        )

    def record(self, lines: DataFrame, dates: Sequence[date], label: str) -> None:
        """Record the part files of ``lines`` in the ledger.

        The entry takes effect only once the table has a commit with the same label.
        """
        part_file_lines = lines.filter("piece IS NOT NULL").filter(
            F.col("file_date").isin(*dates)
        )
        if self._ledger.find(label) or not part_file_lines.isEmpty():
            self._ledger.append(
                part_file_lines.groupBy(*PIECE_KEY).agg(
                    F.expr("max(line_no) n_records")
                ),
                label,
                dates=dates,
            )

    def pieces(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Return the ingested part files with their record counts: at least those for ``dates``, or all by default."""
        entries = [
            entry
            for entry in _get_commits_for_dates(self._ledger, dates)
            if self._table.find(entry.label)
        ]
        ledger_df = (
            self._ledger.read(entries)
            if entries
            else small_frame(self._table.spark, [], LEDGER_SCHEMA)
        )
        return ledger_df.groupBy(*PIECE_KEY).agg(F.max("n_records").alias("n_records"))


def _get_commits_for_dates(table: Table, dates: Sequence[date] | None) -> list[Commit]:
    iso_dates = {day.isoformat() for day in dates or ()}
    return [
        commit
        for commit in table.current()
        if dates is None or iso_dates.intersection(commit.facts.get("dates", ()))
    ]
