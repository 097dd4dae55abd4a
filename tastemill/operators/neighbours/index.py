"""Ratings index for nearest-neighbour search."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.ratings import PAIR_KEY
from tastemill.operators.skew import (
    hint_shuffle_hash,
    isolated_lookup,
    salt_count,
    assign_salt,
    lookup,
    group_by_high_cardinality,
)
from tastemill.runtime import materialize, store

# Above this many vias the degree join needs a shuffle, so its result is materialized to avoid repeating it.
MAX_REJOINED_VIAS = 500_000
# With this many hubs every subject would be in its own class, so it can never be the cheapest choice.
MAX_HUB_CANDIDATES = 64


@dataclass(frozen=True)
class SearchLimits:
    """Limits that control how a search is partitioned. They do not affect its results.

    ``block_ratings`` is the maximum number of ratings per task, at about 100 bytes each. A via's raters are salted
    into buckets (lanes) of about ``raters_per_lane``. The next two model the cost of a hub (hot key) in rater pairs:
    its column costs ``hub_pairs_per_rating`` per rating, and it multiplies the classes to scan by ``classes_per_hub``.
    Each wave of blocks receives about ``wave_ratings``, or ``copies_per_wave`` times the rating count if greater.
    """

    block_ratings: int = 8_000_000
    raters_per_lane: int = 4096
    hub_pairs_per_rating: int = 64
    classes_per_hub: int = 11
    wave_ratings: int = 100_000_000
    copies_per_wave: int = 8

    def ratings_per_wave(self, n_ratings: int) -> int:
        return max(self.wave_ratings, self.copies_per_wave * n_ratings)

    def hub_count(self, degrees: Sequence[int], n_ratings: int) -> int:
        """Return the hub count with the lowest search cost, given the top vias' ``degrees`` in descending order."""

        def estimate_cost(n_hubs: int) -> int:
            n_members = sum(degrees[:n_hubs])
            column_cost = n_hubs * self.hub_pairs_per_rating * n_ratings
            class_cost = n_members * min(self.classes_per_hub**n_hubs, n_members)
            return (
                column_cost + class_cost + sum(degree**2 for degree in degrees[n_hubs:])
            )

        return min(range(len(degrees) + 1), key=estimate_cost)


@dataclass(frozen=True)
class NeighbourIndex:
    """Indexed ratings. ``subject`` and ``via`` hold the source column names, which the tables alias to those two names.

    * ``vias`` is ``(via, degree)``, where the degree is the number of raters.
    * ``ratings`` is ``(subject, via, rating, degree)``.
    * ``hubs`` maps each hub (a via treated as a hot key) to its degree.
    * ``subjects`` holds each subject's ``mean``, ``n_rated``, hub ratings, and ``reach``: the total number of ratings
      across its non-hub vias.

    Two subjects that share fewer than ``min_support`` vias have a similarity of 0.
    """

    subject: str
    via: str
    ratings: DataFrame
    vias: DataFrame
    subjects: DataFrame
    hubs: Mapping[int, int]
    n_ratings: int
    n_vias: int
    global_mean: float | None
    limits: SearchLimits
    min_support: int = 1

    @classmethod
    def build(
        cls,
        pairs: DataFrame,
        user_based: bool = True,
        limits: SearchLimits | None = None,
    ) -> NeighbourIndex:
        """Index ``(user_id, anime_id, rating)``, one row per pair. It is read several times, so pass a stored table."""
        limits = limits or SearchLimits()
        subject_col, via_col = PAIR_KEY if user_based else reversed(PAIR_KEY)
        base_ratings = pairs.selectExpr(
            f"bigint({subject_col}) AS subject",
            f"bigint({via_col}) AS via",
            "double(rating) AS rating",
        )
        vias, stats = store(
            base_ratings.groupBy("via").agg(
                F.expr("count(*) AS degree"), F.expr("sum(rating) AS total")
            ),
            n_ratings=F.expr("coalesce(sum(degree), 0)"),
            widest=F.expr("coalesce(max(degree), 0)"),
            global_mean=F.expr("sum(total) / sum(degree)"),
        )
        vias, hubs = vias.drop("total"), {}
        hub_threshold = math.isqrt(limits.hub_pairs_per_rating * stats["n_ratings"])
        if stats["widest"] > hub_threshold:
            top_vias = (
                vias.filter(f"degree > {hub_threshold}")
                .orderBy(F.desc("degree"), "via")
                .take(MAX_HUB_CANDIDATES)
            )
            hubs = dict(
                top_vias[
                    : limits.hub_count(
                        [degree for _, degree in top_vias], stats["n_ratings"]
                    )
                ]
            )
        ratings = lookup(base_ratings, hint_shuffle_hash(vias, stats["n_rows"]), "via")
        if stats["n_rows"] > MAX_REJOINED_VIAS:
            ratings = materialize(ratings)
        subjects = group_by_high_cardinality(
            ratings, ["subject"], stats["n_ratings"]
        ).agg(
            F.expr("avg(rating) AS mean"),
            F.expr("count(*) AS n_rated"),
            F.expr(f"sum(IF({_via_filter_sql(hubs)}, 0, degree)) AS reach"),
            *(
                F.expr(f"max(IF(via = {hub}, rating, NULL)) AS hub_{i}")
                for i, hub in enumerate(hubs)
            ),
        )
        index_stats = stats["n_ratings"], stats["n_rows"], stats["global_mean"]
        return cls(
            subject_col,
            via_col,
            ratings,
            vias,
            materialize(subjects),
            hubs,
            *index_stats,
            limits,
        )

    @property
    def hub_columns(self) -> list[str]:
        return [f"hub_{i}" for i in range(len(self.hubs))]

    @property
    def via_is_hub(self) -> str:
        """SQL predicate that is true when the ``via`` column is a hub."""
        return _via_filter_sql(self.hubs)

    def with_lanes(self, df: DataFrame) -> DataFrame:
        """Add ``lanes``, the number of salt buckets for each row's via, based on its ``degree``."""
        return df.withColumn("lanes", salt_count("degree", self.limits.raters_per_lane))

    def laned_ratings(self) -> DataFrame:
        """Return the non-hub ratings, each with its salt in ``lane``."""
        ratings = self.with_lanes(self.ratings.filter(f"NOT {self.via_is_hub}"))
        return ratings.withColumn("lane", assign_salt(F.col("lanes"), "subject"))

    def raters(self, vias: DataFrame | None = None) -> DataFrame:
        """Return ``(via, lane, subject, rating, mean, *hub_columns)`` for non-hub vias, limited to ``vias`` if set."""
        ratings = self.laned_ratings()
        if vias is not None:
            ratings = isolated_lookup(
                ratings, vias.select("via").distinct(), "via", "left_semi"
            )
        enriched_ratings = lookup(ratings, self.subjects, "subject")
        return enriched_ratings.select(
            "via", "lane", "subject", "rating", "mean", *self.hub_columns
        )


def _via_filter_sql(vias: Mapping[int, int]) -> str:
    return f"(via IN ({', '.join(map(str, vias))}))" if vias else "false"
