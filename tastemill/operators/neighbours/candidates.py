"""Candidate generation for the neighbour recommender, without a cross join of users and titles.

An estimate is a per-user *base* plus a weighted mean of deviations, which cannot exceed the largest deviation. So each
neighbour has a *posting list* of the titles they rated, with their deviation as the title's *lift*. A hub has too many
raters to read individually, so they share one merged list. Lists are sorted by descending lift and split into
segments, and a user reads only the segments whose best entry could meet their score cutoff (``bar``).

Titles that no neighbour rated all tie at the user's mean, so only their lowest ids matter. They come from an extra
list of all titles in id order, which is scanned only far enough to skip the titles the user or a neighbour rated.

In the item-based model, the base is the user's own largest deviation and the lift is the title's mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import clip, round_two_decimals
from tastemill.operators.lists import ListRequests, exclude_seen
from tastemill.operators.neighbours.by_joins import join_raters
from tastemill.operators.neighbours.index import NeighbourIndex
from tastemill.operators.ranking import number_rows, top_k
from tastemill.operators.ratings import PAIR_KEY
from tastemill.operators.skew import isolated_lookup, lookup
from tastemill.runtime import materialize

ENTRIES_PER_SEGMENT = 1024
# The shortlist only sets the cutoff, so its length affects performance but never the results.
SHORTLIST_PER_PLACE = 3
MAX_SHORTLIST_LENGTH = 1000

_ALL_TITLES, _HUB, _NEIGHBOUR = range(3)
_POSTING_LIST_KEY = ["kind", "source"]
_MAX_ID = 2**63 - 1
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PostingLists:
    """Posting lists for the batch of requests in ``asks``.

    ``entries`` is ``(kind, source, anime_id, lift, promise, position)``, where ``promise`` is the typical lift.
    ``reads`` is ``(user_id, kind, source, base)`` for each list that a requesting user reads.
    """

    asks: ListRequests
    seen: DataFrame
    reads: DataFrame
    entries: DataFrame

    @classmethod
    def of(
        cls,
        index: NeighbourIndex,
        requests: ListRequests,
        titles: DataFrame,
        seen: DataFrame,
    ) -> PostingLists:
        """Build the posting lists needed for ``requests``, limited to the ``titles`` known to the model."""
        users = requests.rows.select("user_id").distinct()
        titles = titles.select("anime_id")
        reads, entries = (
            _build_user_based_postings
            if index.subject == "user_id"
            else _build_item_based_postings
        )(index, users, titles)
        numbered = number_rows(
            materialize(entries),
            [*_POSTING_LIST_KEY, F.desc("lift"), "anime_id"],
            "position",
            start=0,
        ).rows
        return cls(requests, requests.of_askers(seen), reads, numbered)

    def shortlist(self) -> DataFrame:
        """A few unseen ``(user_id, anime_id)`` to start from: the most promising, and those that win ties."""
        length = min(SHORTLIST_PER_PLACE * self.asks.longest, MAX_SHORTLIST_LENGTH)
        order_by = [F.desc("promise"), "anime_id"]
        top_entries = lookup(
            self.reads,
            top_k(self.entries, _POSTING_LIST_KEY, order_by, length),
            _POSTING_LIST_KEY,
        )
        candidates = top_entries.groupBy(
            *PAIR_KEY, F.expr(f"kind = {_ALL_TITLES} AS by_id")
        ).agg(F.expr("max(promise) promise"))
        ranked = top_k(
            exclude_seen(candidates, self.seen), ["user_id", "by_id"], order_by, length
        )
        shortlisted = ranked.join(self._longest(), "user_id").filter(
            f"place <= {SHORTLIST_PER_PLACE} * size"
        )
        return shortlisted.select(*PAIR_KEY).distinct()

    def contenders(
        self, provisional: DataFrame, scale: tuple[float, float]
    ) -> DataFrame:
        """All unseen ``(user_id, anime_id)`` that could take a place in the ``provisional`` lists."""

        def can_meet_cutoff(lift_col: str, id_col: str) -> Column:
            upper_bound = round_two_decimals(
                clip(F.col("base") + F.col(lift_col) + _ROUNDING_TOLERANCE, scale)
            )
            return (upper_bound > F.col("bar")) | (
                (upper_bound == F.col("bar")) & (F.col(id_col) <= F.col("bar_id"))
            )

        entries = self.entries.withColumn(
            "segment", F.expr(f"position div {ENTRIES_PER_SEGMENT}")
        )
        segments = entries.groupBy(*_POSTING_LIST_KEY, "segment").agg(
            F.expr("max(lift) AS best_lift"),
            F.expr("min(anime_id) AS lowest_id"),
            F.expr("count(*) AS size"),
        )
        segments = materialize(segments)
        bounded_reads = lookup(
            self.reads,
            self._bars(provisional).join(self._depths(segments), "user_id"),
            "user_id",
        )
        depth_filter = f"kind != {_ALL_TITLES} OR {{}} < depth"
        segments_to_scan = lookup(bounded_reads, segments, _POSTING_LIST_KEY).filter(
            can_meet_cutoff("best_lift", "lowest_id")
        )
        segments_to_scan = materialize(
            segments_to_scan.filter(
                depth_filter.format(f"segment * {ENTRIES_PER_SEGMENT}")
            )
        )
        candidates = lookup(
            segments_to_scan, entries, [*_POSTING_LIST_KEY, "segment"]
        ).filter(can_meet_cutoff("lift", "anime_id"))
        return exclude_seen(
            candidates.filter(depth_filter.format("position"))
            .select(*PAIR_KEY)
            .distinct(),
            self.seen,
        )

    def _bars(self, provisional: DataFrame) -> DataFrame:
        """Return each user's cutoff, the weakest last entry of their lists. An incomplete list uses its threshold."""
        last_entries = provisional.selectExpr(
            "list_id", "place AS n", "rating", "anime_id"
        )
        cutoffs = self.asks.rows.join(last_entries, ["list_id", "n"], "left").select(
            "user_id",
            F.coalesce(
                "rating", round_two_decimals(F.greatest("threshold", F.lit(-1e9)))
            ).alias("bar"),
            F.coalesce("anime_id", F.lit(_MAX_ID)).alias("bar_id"),
        )
        return cutoffs.groupBy("user_id").agg(
            F.expr("min(bar) AS bar"), F.expr("max(struct(-bar, bar_id)).bar_id bar_id")
        )

    def _depths(self, segments: DataFrame) -> DataFrame:
        """Return a scan depth per user that guarantees a full list of titles neither they nor a neighbour rated."""
        sizes = (
            segments.filter(f"kind != {_ALL_TITLES}")
            .groupBy(*_POSTING_LIST_KEY)
            .agg(F.sum("size").alias("size"))
        )
        title_counts = lookup(self.reads, sizes, _POSTING_LIST_KEY, "left").selectExpr(
            "user_id", "coalesce(size, 0) AS size"
        )
        title_counts = title_counts.union(self.seen.select("user_id", F.lit(1))).union(
            self._longest()
        )
        return title_counts.groupBy("user_id").agg(F.sum("size").alias("depth"))

    def _longest(self) -> DataFrame:
        return self.asks.rows.groupBy("user_id").agg(F.expr("bigint(max(n)) AS size"))


def _build_user_based_postings(
    index: NeighbourIndex, users: DataFrame, titles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    hub_columns = index.hub_columns
    query_subjects = materialize(
        index.subjects.join(users.toDF("subject"), "subject", "left_semi")
    )
    user_ratings = lookup(
        index.ratings.filter(f"NOT {index.via_is_hub}"),
        query_subjects.select("subject", "mean", *hub_columns),
        "subject",
    )
    # Neighbours that share a hub with the user are already covered by that hub's list.
    no_shared_hub = " AND ".join(
        [
            "subject != neighbour",
            *(f"{name} + their_{name} IS NULL" for name in hub_columns),
        ]
    )
    co_raters = join_raters(
        index, user_ratings, index.raters(user_ratings), hub_columns
    ).filter(no_shared_hub)
    rated_hubs = ", ".join(
        f"IF({name} IS NULL, NULL, {i}L)" for i, name in enumerate(hub_columns)
    )
    hub_source_expr = (
        f"explode(array_compact(array({rated_hubs or 'bigint(NULL)'}))) AS source"
    )
    reads = materialize(
        co_raters.selectExpr(
            "subject AS user_id",
            f"{_NEIGHBOUR} AS kind",
            "neighbour AS source",
            "mean AS base",
        )
        .distinct()
        .union(query_subjects.selectExpr("subject", f"{_HUB}", hub_source_expr, "mean"))
        .union(query_subjects.selectExpr("subject", f"{_ALL_TITLES}", "0L", "mean"))
    )

    eligible_ratings = isolated_lookup(
        index.ratings.withColumnRenamed("via", "anime_id"),
        titles,
        "anime_id",
        "left_semi",
    )
    postings = lookup(eligible_ratings, index.subjects, "subject").withColumn(
        "lift", F.expr("rating - mean")
    )
    mean_lifts = materialize(
        postings.groupBy("anime_id").agg(F.avg("lift").alias("typical"))
    )
    hub_groups = postings.selectExpr(
        f"{_HUB} AS kind", hub_source_expr, "anime_id", "lift"
    ).groupBy(*_POSTING_LIST_KEY, "anime_id")
    neighbours = (
        reads.filter(f"kind = {_NEIGHBOUR}").selectExpr("source AS subject").distinct()
    )
    neighbour_postings = lookup(
        lookup(postings, neighbours, "subject", "left_semi"), mean_lifts, "anime_id"
    )
    entries = (
        hub_groups.agg(F.max("lift").alias("lift"), F.avg("lift").alias("promise"))
        .union(
            neighbour_postings.selectExpr(
                f"{_NEIGHBOUR}", "subject", "anime_id", "lift", "(lift + typical) / 2"
            )
        )
        .union(
            mean_lifts.selectExpr(
                f"{_ALL_TITLES}", "0L", "anime_id", "0D AS lift", "0D AS promise"
            )
        )
    )
    return reads, entries


def _build_item_based_postings(
    index: NeighbourIndex, users: DataFrame, titles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build one merged posting list, read by every user, of all titles scored by their mean rating."""
    list_key_exprs = f"{_HUB} AS kind", "0L AS source"
    user_ratings = lookup(
        isolated_lookup(index.ratings, users.toDF("via"), "via", "left_semi"),
        index.subjects,
        "subject",
    )
    bases = user_ratings.groupBy("via").agg(
        F.expr("greatest(max(rating - mean), 0) AS base")
    )
    eligible_titles = index.subjects.join(
        titles.toDF("subject"), "subject", "left_semi"
    )
    entries = eligible_titles.selectExpr(
        *list_key_exprs, "subject AS anime_id", "mean AS lift", "mean AS promise"
    )
    return (
        materialize(bases.selectExpr("via AS user_id", *list_key_exprs, "base")),
        entries,
    )
