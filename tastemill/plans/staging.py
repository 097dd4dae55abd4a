"""Spark jobs that clean, validate and stage a batch of drops so that each can be published separately.

Each feed is scanned once and each table is written once, regardless of how many days the batch covers. Staged data
is not visible to readers until :mod:`tastemill.plans.loads` commits it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.functions.columns import counts_per_day, recode
from tastemill.operators.catalog import (
    validate_snapshots,
    merge_snapshots,
    prepare_snapshots,
)
from tastemill.operators.constraints import CATALOG_TABLE, RATINGS_TABLE
from tastemill.operators.ranking import number_rows
from tastemill.operators.ratings import rejection_reason
from tastemill.operators.skew import isolated_lookup, lookup
from tastemill.plans.seen_lines import LINE_LINEAGE, LINE_ORDER, SeenLines
from tastemill.runtime import (
    MaterializedResult,
    run_concurrently,
    store,
    compute_task_count,
)
from tastemill.sources.buckets import BucketSpec
from tastemill.sources.drops import (
    CATALOG,
    RATINGS,
    SYNOPSES,
    Drop,
    get_sibling_catalog_path,
    read_drops,
    read_part_files,
)
from tastemill.sources.warehouse import Table, Warehouse, StagedFiles

# Lineage column that loads write alongside the declared schema.
CATALOG_LINEAGE = "last_loaded date"

# Target (min, max) titles per bucket. The catalog is rebucketed once its buckets reach four times the maximum.
TITLES_PER_BUCKET = (20_000, 250_000)
# Each task sorts its bucket's rows for all days at once, including synopses, so a backlog needs more buckets.
MOST_ROWS_MERGED_PER_BUCKET = 300_000

ACCEPTED = "reason IS NULL"
REJECTED = "reason IS NOT NULL"


class StagedDrop(NamedTuple):
    """A drop's staged output: ``rows`` for the target table, ``rejected`` rows for quarantine, and commit metadata."""

    rows: StagedFiles | None
    rejected: StagedFiles | None
    facts: dict[str, Any]


class ValidatedSnapshots(NamedTuple):
    """Cleaned snapshot rows with any rejection ``reason``, and the accepted and rejected counts per day."""

    rows: DataFrame | None
    n_accepted: Mapping[date, int]
    n_rejected: Mapping[date, int]

    @classmethod
    def read(cls, spark: SparkSession, drops: Sequence[Drop]) -> ValidatedSnapshots:
        """Read and validate snapshots. Raises if either file of a snapshot is missing or lacks a column."""
        if not drops:
            return cls(None, {}, {})
        days = [drop.day for drop in drops]
        synopses, titles = run_concurrently(
            spark,
            lambda: read_drops(spark, SYNOPSES, [drop.path for drop in drops]),
            lambda: read_drops(
                spark, CATALOG, [get_sibling_catalog_path(drop.path) for drop in drops]
            ),
        )
        rows, counts = store(
            validate_snapshots(prepare_snapshots(titles, synopses)),
            accepted=counts_per_day(days, ACCEPTED),
            rejected=counts_per_day(days, REJECTED),
        )
        return cls(
            rows,
            _key_by_day(days, counts["accepted"]),
            _key_by_day(days, counts["rejected"]),
        )

    def lists_titles(self, day: date) -> bool:
        """Return whether the day's snapshot has any row with an id, accepted or rejected."""
        return self.n_accepted[day] + self.n_rejected[day] > 0


def build_catalog_versions(
    catalog: Table, snapshots: ValidatedSnapshots, days: Sequence[date]
) -> tuple[DataFrame, BucketSpec]:
    """Return the catalog version after each day in ``days``, along with the bucket spec used.

    Only the snapshots are shuffled, unless the stored catalog is unbucketed or has too few buckets for this merge.
    """
    existing = catalog.read(extra_columns=CATALOG_LINEAGE)
    n_titles = max(snapshots.n_accepted.values())
    commits = [commit for commit in catalog.current() if commit.folder]
    buckets = BucketSpec(
        "anime_id", commits[0].facts.get("buckets", 0) if len(commits) == 1 else 0
    )
    required_buckets = -(
        -sum(snapshots.n_accepted[day] for day in days) // MOST_ROWS_MERGED_PER_BUCKET
    )
    if (
        n_titles < 4 * TITLES_PER_BUCKET[1] * buckets.count
        and required_buckets <= 4 * buckets.count
    ):
        existing = buckets.read(
            catalog.spark, catalog.locate(commits[0].folder), existing.schema
        )
    else:
        n_titles = max(n_titles, existing.count())
        # Spark treats a single bucket as no bucketing at all.
        buckets = BucketSpec(
            "anime_id",
            max(
                2,
                required_buckets,
                compute_task_count(catalog.spark, n_titles, *TITLES_PER_BUCKET),
            ),
        )
        existing = buckets.spread(existing)
    return merge_snapshots(existing, buckets.spread(snapshots.rows), days), buckets


def stage_snapshots(
    warehouse: Warehouse, snapshots: ValidatedSnapshots, days: Sequence[date]
) -> dict[str, StagedDrop]:
    """Stage the catalog version after each day in ``days``, and return the results keyed by drop name."""
    if not days:
        return {}
    catalog = warehouse["catalog"]
    versions, buckets = build_catalog_versions(catalog, snapshots, days)
    active_counts = counts_per_day(days, "NOT deleted", "snapshot_date")
    rejected = snapshots.rows.filter(REJECTED).filter(F.col("file_date").isin(*days))
    n_rejected = sum(snapshots.n_rejected[day] for day in days)
    (catalog_files, counts), quarantine_files = run_concurrently(
        warehouse.spark,
        lambda: catalog.write_parts(
            versions, "snapshot_date", buckets.write, n_live=active_counts
        ),
        lambda: _write_per_day(warehouse["catalog_quarantine"], rejected, n_rejected),
    )
    declared_schema = StructType.fromDDL(CATALOG_TABLE.schema)
    staged = {}
    for day, n_titles in _key_by_day(days, counts["n_live"]).items():
        version = catalog_files.get(str(day))
        metadata = {
            "snapshot_date": day,
            "buckets": buckets.count,
            "n_loaded": n_titles,
            "n_accepted": snapshots.n_accepted[day],
            "n_rejected": snapshots.n_rejected[day],
        }
        rows = version and StagedFiles(version.path, declared_schema)
        staged[SYNOPSES.file_name(day)] = StagedDrop(
            rows, quarantine_files.get(str(day)), metadata
        )
    return staged


def stage_ratings(
    warehouse: Warehouse, prior_snapshot_counts: Mapping[Drop, int], titles: DataFrame
) -> dict[str, StagedDrop]:
    """Stage the accepted lines of ratings files with consecutive ids, and return the results keyed by drop name.

    ``prior_snapshot_counts`` maps each file, in load order, to the number of snapshots merged before it.
    ``titles`` is the output of :func:`tastemill.operators.catalog.find_first_known_steps`. Files with no title ids
    are omitted unless they are supplements.
    """
    if not prior_snapshot_counts:
        return {}
    ratings = warehouse["ratings"]
    days = [drop.day for drop in prior_snapshot_counts]
    lines = read_part_files(
        warehouse.spark, RATINGS, [drop.path for drop in prior_snapshot_counts]
    )
    seen = SeenLines(warehouse, "ratings")
    new_lines = _exclude_already_quarantined(
        warehouse["ratings_quarantine"], seen.unseen(lines, days), prior_snapshot_counts
    )
    validated = (
        isolated_lookup(new_lines, titles, "anime_id", "left")
        .withColumn(
            "merged",
            recode("file_date", _key_by_day(days, prior_snapshot_counts.values())),
        )
        .select(
            *lines.columns,
            rejection_reason(lines, "known_after <= merged").alias("reason"),
        )
        .drop("extra_fields")
    )
    next_id = next_rating_id(ratings)
    numbered, counts = assign_rating_ids(
        validated,
        [recode("file_date", _key_by_day(days, range(len(days)))), "piece", "line_no"],
        next_id,
        accepted=counts_per_day(days, ACCEPTED),
        rejected=counts_per_day(days, REJECTED),
        titled=counts_per_day(days, "anime_id IS NOT NULL"),
    )
    accepted = numbered.filter(ACCEPTED).select(*RATINGS_TABLE.names, *LINE_ORDER)
    rejected = numbered.filter(REJECTED).drop("rating_id")
    ratings_files, quarantine_files = run_concurrently(
        warehouse.spark,
        lambda: _write_per_day(ratings, accepted, sum(counts["accepted"])),
        lambda: _write_per_day(
            warehouse["ratings_quarantine"], rejected, sum(counts["rejected"])
        ),
    )
    staged = {}
    has_part_files = not lines.filter("piece IS NOT NULL").isEmpty()
    for index, drop in enumerate(prior_snapshot_counts):
        n_accepted = counts["accepted"][index]
        next_id += n_accepted
        metadata = {
            "dates": [drop.day],
            "next_id": next_id,
            "n_loaded": n_accepted,
            "n_accepted": n_accepted,
            "n_rejected": counts["rejected"][index],
        }
        if counts["titled"][index] or drop.is_supplement:
            if has_part_files:
                seen.record(lines, [drop.day], drop.label)
            staged[drop.name] = StagedDrop(
                ratings_files.get(str(drop.day)),
                quarantine_files.get(str(drop.day)),
                metadata,
            )
    return staged


def next_rating_id(ratings: Table) -> int:
    """Return the maximum stored id plus one, or 1 if empty. Loads record it, so only the first load scans the table."""
    recorded_id = ratings.commit(ratings.version()).facts.get("next_id")
    return (
        ratings.read().agg(F.expr("coalesce(max(rating_id), 0) + 1")).first()[0]
        if recorded_id is None
        else recorded_id
    )


def assign_rating_ids(
    validated: DataFrame,
    order_by: Sequence[Column | str],
    first_id: int,
    **measures: Column,
) -> MaterializedResult:
    """Add ``rating_id``. Accepted lines sort first, so one pass gives them consecutive ids in ``order_by`` order."""
    return number_rows(
        validated, [F.expr(REJECTED), *order_by], "rating_id", first_id, **measures
    )


def _exclude_already_quarantined(
    quarantine: Table, lines: DataFrame, drops: Iterable[Drop]
) -> DataFrame:
    """Filter out supplement lines that were quarantined by an earlier load of the same drop."""
    supplement_labels = {drop.name: drop.label for drop in drops if drop.is_supplement}
    prior_commits = [
        commit
        for commit in quarantine.current()
        if (prior_drop := Drop.at(commit.label or ""))
        and supplement_labels.get(prior_drop.name, commit.label) != commit.label
    ]
    if not prior_commits:
        return lines
    rejected = quarantine.read(prior_commits, LINE_LINEAGE).select(*LINE_ORDER)
    return lookup(lines, rejected, LINE_ORDER, "left_anti", match_nulls=True)


def _write_per_day(
    table: Table, rows: DataFrame, n_rows: int
) -> dict[str, StagedFiles]:
    """Write rows partitioned by a copy of ``file_date``, so that the original column stays in the data files."""
    return (
        table.write_parts(rows.withColumn("day", F.col("file_date")), "day")[0]
        if n_rows
        else {}
    )


def _key_by_day(days: Sequence[date], values: Iterable[int]) -> dict[date, int]:
    return dict(zip(days, values, strict=True))
