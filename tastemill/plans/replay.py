"""Reprocess ratings that were quarantined only because they arrived before their title was in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.skew import isolated_lookup, lookup
from tastemill.plans.loads import append_ratings
from tastemill.plans.seen_lines import LINE_LINEAGE, LINE_ORDER, SeenLines
from tastemill.runtime import scratch_scope, store
from tastemill.sources.drops import RATINGS
from tastemill.sources.warehouse import Warehouse


@scratch_scope()
def replay_early_ratings(warehouse: Warehouse) -> DataFrame:
    """Append quarantined lines whose title is now in the catalog, even if soft-deleted, and return the new rows.

    After a replay, the stored ratings no longer depend on whether a line or its title arrived first. Each line is
    stored once, even if it was quarantined repeatedly or already loaded from a later delivery. The quarantine is
    not modified; ``ratings_replayed`` tracks the replayed lines so that later runs do not rescan their dates.
    An interrupted run is safe to retry. Like a load, this must be the only writer to the ratings table.
    """
    ratings, new_commits = warehouse["ratings"], []
    if warehouse["ratings_quarantine"].exists():
        matched_lines = isolated_lookup(
            _get_pending_replay_lines(warehouse),
            warehouse["catalog"].read(),
            "anime_id",
            "left_semi",
        )
        replay_lines, metrics = store(
            matched_lines.distinct(), dates=F.collect_set("file_date")
        )
        if metrics["n_rows"]:
            label = f"replay after {ratings.version()}"
            dates = sorted(metrics["dates"])
            new_lines = (
                SeenLines(warehouse, "ratings")
                .not_stored(replay_lines, dates)
                .selectExpr("*", "string(NULL) AS reason")
            )
            new_commits.append(
                append_ratings(warehouse, new_lines, LINE_ORDER, label, dates=dates)
            )
            warehouse["ratings_replayed"].append(
                replay_lines.select(*LINE_ORDER), label
            )
    return ratings.read(new_commits, LINE_LINEAGE)


def _get_pending_replay_lines(warehouse: Warehouse) -> DataFrame:
    """Return the lines from daily files that were rejected only for an unknown title and are not yet replayed."""
    rejected = warehouse["ratings_quarantine"].read(extra_columns=LINE_LINEAGE)
    candidates = rejected.filter(
        "reason = 'unknown_title' AND user_id IS NOT NULL AND file_date IS NOT NULL"
    )
    replayed = warehouse["ratings_replayed"].create_if_absent(LINE_LINEAGE).read()
    return lookup(
        candidates.select(*LINE_ORDER, *RATINGS.headers),
        replayed,
        LINE_ORDER,
        "left_anti",
        match_nulls=True,
    )
