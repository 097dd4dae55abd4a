"""Load the daily file drops into the warehouse.

A snapshot contains the full catalog for its date: listed titles are upserted or restored, and all others are
soft-deleted. A ratings file is incremental: its rows are validated against the catalog and appended.
Rejected rows go to ``catalog_quarantine`` and ``ratings_quarantine`` with a rejection reason.

Loads are atomic and idempotent. The last step is a commit, labelled with the file name, that publishes the rows.
An interrupted load therefore publishes nothing to its target table, and a completed load is skipped on a rerun.

A folder whose part files have changed since it was loaded is reloaded as a *supplement*. For ratings, only unprocessed
lines are loaded. A snapshot is merged again in full, restoring titles soft-deleted because of missing part files.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import batched
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.catalog import find_first_known_steps
from tastemill.operators.constraints import RATINGS_TABLE
from tastemill.plans import staging
from tastemill.plans.seen_lines import LINE_LINEAGE
from tastemill.runtime import scratch_scope, run_concurrently, small_frame
from tastemill.sources.drops import (
    RATINGS,
    SYNOPSES,
    Drop,
    Feed,
    InvalidDropError,
    get_sibling_catalog_path,
    list_drops,
    compute_listing_digest,
)
from tastemill.sources.warehouse import Commit, Warehouse

log = logging.getLogger(__name__)

# Batch size for processing a backlog. Limits the work lost if a run is interrupted.
DROPS_PER_BATCH = 32


class EmptySnapshotError(InvalidDropError):
    """Raised when a snapshot has no titles, since applying it would soft-delete the entire catalog."""


class LoadResult(NamedTuple):
    """The result of loading a drop. ``n_rows`` counts the active titles after a snapshot, or the ratings appended.

    ``outcome`` is ``applied``, or the reason the drop was skipped: ``empty`` for a file with no titles, ``duplicate``
    for a file already loaded, and ``stale`` for a snapshot older than one already applied.
    """

    outcome: str
    n_rows: int | None = None


def load_snapshot(warehouse: Warehouse, synopsis_path: str) -> LoadResult:
    """Merge the snapshot made up of a synopsis file and its sibling catalog file.

    Raises if either file is missing or the snapshot is empty.
    """
    (result,) = load_in_order(warehouse, [_parse_drop(SYNOPSES, synopsis_path)])
    if result.outcome == "empty":
        raise EmptySnapshotError(
            f"{get_sibling_catalog_path(synopsis_path)} lists no title"
        )
    return result


def load_ratings(warehouse: Warehouse, path: str) -> LoadResult:
    """Append a ratings file's accepted lines with new consecutive ids."""
    (result,) = load_in_order(warehouse, [_parse_drop(RATINGS, path)])
    return result


def load_drops(warehouse: Warehouse, folder: str) -> dict[str, LoadResult]:
    """Load every drop in a folder in date order, with each day's snapshot before its ratings.

    After an interruption, a rerun resumes from the first file that was not loaded.
    """
    drops = list_drops(warehouse.spark, folder)
    return {
        drop.name: result
        for drop, result in zip(drops, load_in_order(warehouse, drops), strict=True)
    }


def load_in_order(warehouse: Warehouse, drops: Iterable[Drop]) -> list[LoadResult]:
    """Load drops in batches that share Spark jobs, with the same result as loading them sequentially.

    A missing or unusable file raises after the preceding drops have been loaded.
    """
    # Part files are listed before they are read, so one that lands in between at worst causes a redundant supplement.
    listed_drops = (
        drop._replace(listing=compute_listing_digest(warehouse.spark, drop))
        for drop in drops
    )
    return [
        result
        for batch in batched(listed_drops, DROPS_PER_BATCH)
        for result in _load_batch(warehouse, batch)
    ]


def append_ratings(
    warehouse: Warehouse,
    validated: DataFrame,
    line_key: Sequence[str],
    label: str,
    quarantine_table: str = "ratings_quarantine",
    **metadata: Any,
) -> Commit:
    """Append the lines with no rejection ``reason`` in one commit, assigning ids in ``line_key`` order."""
    ratings = warehouse["ratings"]
    first_id = staging.next_rating_id(ratings)
    lines = validated.select(*line_key, "user_id", "anime_id", "rating", "reason")
    numbered, counts = staging.assign_rating_ids(
        lines, line_key, first_id, n_rejected=F.count("reason")
    )
    n_accepted = counts["n_rows"] - counts["n_rejected"]
    metadata.update(
        n_accepted=n_accepted,
        n_rejected=counts["n_rejected"],
        next_id=first_id + n_accepted,
    )
    if counts["n_rejected"]:
        warehouse[quarantine_table].append(
            numbered.filter(staging.REJECTED).drop("rating_id"), label
        )
    if not n_accepted:
        return ratings.note(label, **metadata)
    return ratings.append(
        numbered.filter(staging.ACCEPTED).select(*RATINGS_TABLE.names, *line_key),
        label,
        **metadata,
    )


def get_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the loaded drops and supplements, with the accepted and rejected row counts of each."""
    loads = [
        (
            table,
            drop.name,
            drop.day,
            commit.facts["n_accepted"],
            commit.facts["n_rejected"],
        )
        for table in ("catalog", "ratings")
        for commit in warehouse[table].history()
        if (drop := Drop.at(commit.label or ""))
    ]
    schema = "table_name string, file_name string, file_date date, n_accepted bigint, n_rejected bigint"
    return small_frame(warehouse.spark, loads, schema)


def read_daily_ratings(warehouse: Warehouse) -> DataFrame:
    """Read the ratings loaded from daily files, with the ``file_date``, ``line_no`` and ``piece`` lineage columns."""
    ratings = warehouse["ratings"]
    return ratings.read(
        [commit for commit in ratings.current() if "dates" in commit.facts],
        LINE_LINEAGE,
    )


def titles_with_new_ratings(warehouse: Warehouse) -> DataFrame:
    """Return the catalog with the count, sum and maximum id of each title's ratings from daily files."""
    agg_exprs = (
        "count(*) AS n_new_ratings",
        "sum(rating) AS new_rating_sum",
        "max(rating_id) AS last_rating_id",
    )
    title_stats = (
        read_daily_ratings(warehouse).groupBy("anime_id").agg(*map(F.expr, agg_exprs))
    )
    titles = warehouse["catalog"].read().join(title_stats, "anime_id", "left")
    return titles.fillna(0, ["n_new_ratings", "new_rating_sum"])


def _load_batch(warehouse: Warehouse, drops: Sequence[Drop]) -> list[LoadResult]:
    try:
        # Two different deliveries of the same drop cannot share a batch, since the second supplements the first.
        if len({drop.name for drop in drops}) == len(
            {(drop.name, drop.listing) for drop in drops}
        ):
            with scratch_scope():
                return _load_together(
                    warehouse, [_flag_supplement(warehouse, drop) for drop in drops]
                )
    except InvalidDropError:
        if len(drops) == 1:
            raise
    # Nothing was published. Bisect the batch to load everything before an invalid file, then raise for that file only.
    midpoint = len(drops) // 2
    return _load_batch(warehouse, drops[:midpoint]) + _load_batch(
        warehouse, drops[midpoint:]
    )


def _flag_supplement(warehouse: Warehouse, drop: Drop) -> Drop:
    initial_commit = warehouse[_get_target_table(drop)].find(drop.name)
    has_changed = (
        drop.listing
        and initial_commit
        and initial_commit.facts.get("listing") not in (None, drop.listing)
    )
    return drop._replace(is_supplement=bool(has_changed))


def _load_together(warehouse: Warehouse, drops: Sequence[Drop]) -> list[LoadResult]:
    new_drops: dict[str, Drop] = {}
    for drop in drops:
        if not warehouse[_get_target_table(drop)].find(drop.label):
            new_drops.setdefault(drop.name, drop)
    snapshots = staging.ValidatedSnapshots.read(
        warehouse.spark, [drop for drop in new_drops.values() if drop.is_snapshot]
    )

    # Load order alone determines which snapshots apply and how many of them precede each ratings file.
    latest_date = date.fromisoformat(
        warehouse["catalog"].fact("snapshot_date", date.min.isoformat())
    )
    applied_dates = []
    stale_names = set()
    prior_snapshot_counts = {}
    for drop in new_drops.values():
        if not drop.is_snapshot:
            prior_snapshot_counts[drop] = len(applied_dates)
        elif snapshots.lists_titles(drop.day) and drop.day < latest_date:
            stale_names.add(drop.name)
        elif snapshots.lists_titles(drop.day):
            applied_dates.append(drop.day)
            latest_date = drop.day

    titles = find_first_known_steps(
        warehouse["catalog"].read(), snapshots.rows, applied_dates
    )
    staged_snapshots, staged_ratings = run_concurrently(
        warehouse.spark,
        lambda: staging.stage_snapshots(warehouse, snapshots, applied_dates),
        lambda: staging.stage_ratings(warehouse, prior_snapshot_counts, titles),
    )
    staged = staged_snapshots | staged_ratings
    results = []
    for drop in drops:
        result = (
            LoadResult("stale")
            if drop.name in stale_names
            else _publish(warehouse, drop, staged.get(drop.name))
        )
        log.info("%s: %s", drop.name, result)
        results.append(result)
    return results


def _publish(
    warehouse: Warehouse, drop: Drop, staged: staging.StagedDrop | None
) -> LoadResult:
    table = warehouse[_get_target_table(drop)]
    if existing_commit := table.find(drop.label):
        # A matching origin indicates a retry: the caller was interrupted before it received the result of its load.
        is_retry = (
            drop.origin is not None
            and existing_commit.facts.get("origin") == drop.origin
        )
        return (
            LoadResult("applied", existing_commit.facts["n_loaded"])
            if is_retry
            else LoadResult("duplicate")
        )
    if staged is None:
        return LoadResult("empty")
    if staged.rejected:
        # A snapshot is validated in full on every load, so its rejected rows overwrite the previous ones.
        label = drop.name if drop.is_snapshot else drop.label
        warehouse[f"{_get_target_table(drop)}_quarantine"].append(
            staged.rejected, label
        )
    metadata = {**staged.facts, "origin": drop.origin, "listing": drop.listing}
    if staged.rows is None:
        table.note(drop.label, **metadata)
    elif drop.is_snapshot:
        table.replace(staged.rows, drop.label, **metadata)
    else:
        table.append(staged.rows, drop.label, **metadata)
    return LoadResult("applied", metadata["n_loaded"])


def _get_target_table(drop: Drop) -> str:
    return "catalog" if drop.is_snapshot else "ratings"


def _parse_drop(feed: Feed, path: str) -> Drop:
    day = feed.date_of(path)
    if day is None:
        raise InvalidDropError(f"{path} is not named {feed.stem}_<yyyy-mm-dd>.csv")
    return Drop(feed, day, path)
