"""Recommendation list requests, and recommenders that need no trained model."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import (
    clip,
    round_nine_decimals,
    ratio_half_even,
    round_two_decimals,
)
from tastemill.operators.ranking import (
    explode_range,
    number_rows,
    number_rows_within_groups,
    top_k,
)
from tastemill.operators.ratings import PAIR_KEY, RATING_SCALE
from tastemill.operators.sampling import with_permuted_position
from tastemill.operators.skew import isolated_lookup, assign_salt, lookup

DEFAULT_LIST_LENGTH = 10
DEFAULT_THRESHOLD = 6

# Number of a user's top ratings eligible to seed a same-cluster list, regardless of the list length.
N_SEED_CANDIDATES = 10

# Maximum number of requests for which user ids are inlined in the query plan as literals.
FEW_ASKS = 256
LONG_LIST_SALT_COUNT = 256


class ListRequests(NamedTuple):
    """A batch of list requests: ``rows`` is ``(list_id, user_id, n, threshold)``, and no ``n`` exceeds ``longest``.

    ``few_users`` holds the distinct user ids if there are at most ``FEW_ASKS`` requests, and is ``None`` otherwise.
    """

    rows: DataFrame
    longest: int
    few_users: Sequence[int] | None = None

    @classmethod
    def from_requests(cls, requests: DataFrame) -> ListRequests:
        """Create one request per ``(request_id, user_id, num_recos, rating_threshold)``, using defaults for nulls."""
        rows = requests.selectExpr(
            "bigint(request_id) AS list_id",
            "bigint(user_id) AS user_id",
            f"int(coalesce(num_recos, {DEFAULT_LIST_LENGTH})) AS n",
            f"double(coalesce(rating_threshold, {DEFAULT_THRESHOLD})) AS threshold",
        )
        return cls.counted(rows.filter("n > 0 AND user_id IS NOT NULL"))

    @classmethod
    def for_users(
        cls,
        users: DataFrame,
        n: int = DEFAULT_LIST_LENGTH,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> ListRequests:
        """Create one request per distinct ``user_id``. Supports any number of users."""
        user_ids = users.select("user_id").dropna().distinct()
        rows = user_ids.selectExpr(
            "bigint(user_id) AS list_id", "bigint(user_id) AS user_id", f"{n} AS n"
        )
        return cls(
            rows.withColumn("threshold", F.lit(float(threshold))).filter("n > 0"), n
        )

    @classmethod
    def counted(cls, rows: DataFrame) -> ListRequests:
        """Create a batch from ``rows``, collecting the user ids if there are at most ``FEW_ASKS`` requests."""
        head = rows.select("user_id", "n").take(FEW_ASKS + 1)
        if len(head) > FEW_ASKS:
            return cls(rows, rows.agg(F.max("n")).first()[0])
        return cls(
            rows,
            max((row.n for row in head), default=1),
            sorted({row.user_id for row in head}),
        )

    def of_askers(self, ratings: DataFrame) -> DataFrame:
        """Filter ``ratings`` to the requesting users. For a small batch, the filter is pushed down to the scan."""
        if self.few_users is not None:
            return ratings.filter(F.col("user_id").isin(*self.few_users))
        return isolated_lookup(
            ratings, self.rows.select("user_id").distinct(), "user_id", "left_semi"
        )

    def unseen(self, titles: DataFrame, seen: DataFrame) -> DataFrame:
        """Pair each distinct requesting ``user_id`` with every row of ``titles`` that the user has not rated.

        The result has about users x titles rows, so use this for explicit requests, not for all users. For a small
        batch, the user ids are exploded onto the titles without a shuffle. Otherwise each user is expanded into
        ranges of title numbers, which are distributed across the cluster and joined on that number.
        """
        if self.few_users is not None:
            id_literals = ", ".join(f"{user_id}L" for user_id in self.few_users)
            candidates = titles.selectExpr(
                f"explode(CAST(array({id_literals}) AS array<bigint>)) AS user_id", "*"
            )
        else:
            numbered, stats = number_rows(titles, [], "title_no", start=0)
            slots = explode_range(
                self.rows.select("user_id").distinct(),
                F.lit(stats["n_rows"]),
                "title_no",
            )
            candidates = slots.join(numbered, "title_no").select(
                "user_id", *titles.columns
            )
        return exclude_seen(candidates, self.of_askers(seen))

    def best(self, estimates: DataFrame) -> DataFrame:
        """Return the top candidates of each list as ``(list_id, user_id, place, anime_id, rating)``.

        The input needs the request columns and an ``estimate``. The threshold applies to the estimate, while the
        sort order uses the rounded ``rating``, then the id.
        """
        eligible = estimates.filter(
            round_nine_decimals(F.col("estimate")) >= F.col("threshold")
        )
        rated = eligible.withColumn("rating", round_two_decimals(F.col("estimate")))
        top_n = self.cut(
            rated.select("list_id", "user_id", "n", "anime_id", "rating"),
            [F.desc("rating"), "anime_id"],
        )
        return top_n.select("list_id", "user_id", "place", "anime_id", "rating")

    def cut(self, candidates: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
        """Return the first ``n`` candidates of each list, with their rank in ``place``.

        If the lists are too long for Spark's window group limit optimization, a salted top-k runs first.
        """
        if self.longest > int(
            candidates.sparkSession.conf.get(
                "spark.sql.optimizer.windowGroupLimitThreshold"
            )
        ):
            salted = candidates.withColumn(
                "lane", assign_salt(F.lit(LONG_LIST_SALT_COUNT), "anime_id")
            )
            candidates = (
                top_k(salted, ["list_id", "lane"], order_by, self.longest)
                .filter("place <= n")
                .drop("lane")
            )
        return top_k(candidates, ["list_id"], order_by, self.longest).filter(
            "place <= n"
        )


def get_unseen_titles(
    users: DataFrame, titles: DataFrame, seen: DataFrame
) -> DataFrame:
    """Return the recommendation candidates for each distinct ``user_id``: all rows of ``titles`` they have not rated."""
    return ListRequests.counted(ListRequests.for_users(users).rows).unseen(titles, seen)


def get_top_liked(
    ratings: DataFrame,
    threshold: float | None = DEFAULT_THRESHOLD,
    n: int = N_SEED_CANDIDATES,
) -> DataFrame:
    """Return each user's ``n`` highest ratings of at least ``threshold``, breaking ties by title, then ``rating_id``."""
    liked = (
        ratings if threshold is None else ratings.filter(F.col("rating") >= threshold)
    )
    return top_k(liked, ["user_id"], [F.desc("rating"), "anime_id", "rating_id"], n)


def mean_rating_scores(
    ratings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    scale: tuple[float, float] = RATING_SCALE,
) -> DataFrame:
    """Return ``(anime_id, rating)`` for titles whose clipped mean meets the threshold before rounding."""
    totals = ratings.groupBy("anime_id").agg(
        F.expr("sum(rating) AS total"), F.expr("count(*) AS n")
    )
    eligible = totals.filter(clip(F.expr("total / n"), scale) >= threshold)
    return eligible.select(
        "anime_id",
        clip(ratio_half_even(F.col("total"), F.col("n")), scale).alias("rating"),
    )


def top_scored_unseen(
    scores: DataFrame, seen: DataFrame, n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` unseen titles for every user in ``seen``, ranked by a global ``rating``.

    Titles are ranked once. A user with s ratings has n unseen titles within the first n + s ranks, and only ratings
    within those ranks extend the range to scan. This keeps the candidate count close to the output size.
    """
    ranked, stats = number_rows(scores, [F.desc("rating"), "anime_id"], "rank", start=0)
    user_counts = seen.groupBy("user_id").count()
    seen_ranks = isolated_lookup(
        lookup(seen, ranked.select("anime_id", "rank"), "anime_id"),
        user_counts,
        "user_id",
    )
    excluded_ranks = (
        seen_ranks.filter(f"rank < count + {n}").select("user_id", "rank").distinct()
    )
    skip_counts = user_counts.select("user_id").join(
        excluded_ranks.groupBy("user_id").count(), "user_id", "left"
    )
    ranks = explode_range(
        skip_counts,
        F.expr(f"least(coalesce(count, 0) + {n}, {stats['n_rows']})"),
        "rank",
    ).drop("count")
    top_n = top_k(
        ranks.join(excluded_ranks, ["user_id", "rank"], "left_anti"),
        ["user_id"],
        ["rank"],
        n,
    )
    return lookup(top_n, ranked, "rank").select("user_id", "place", *scores.columns)


def with_cluster_slots(clusters: DataFrame) -> DataFrame:
    """Add each title's ``slot``, its zero-based index by id within its ``cluster``, and that cluster's ``size``."""
    members, sizes = number_rows_within_groups(
        clusters.dropna(subset=["anime_id", "cluster"]),
        ["cluster"],
        ["anime_id"],
        "slot",
    )
    return lookup(members, sizes, "cluster")


def recommend_from_same_cluster(
    requests: ListRequests,
    ratings: DataFrame,
    clusters: DataFrame,
    seed: int = 0,
    candidate_pool: DataFrame | None = None,
) -> DataFrame:
    """For each request, sample one of the user's top-rated titles, then ``n`` unseen titles from its cluster.

    ``ratings`` are the active ratings and ``clusters`` is ``(anime_id, cluster)``. Each list reads only enough of its
    own random permutation of the cluster to skip the user's seen titles, so clusters can be of any size.
    Any liked title can be the seed. ``candidate_pool`` optionally restricts the titles to sample from, in the format
    of :func:`with_cluster_slots`.
    Returns ``(list_id, user_id, place, seed_anime_id, cluster, anime_id)``.
    """
    title_clusters = clusters.select("anime_id", "cluster").dropna()
    candidate_pool = (
        with_cluster_slots(title_clusters) if candidate_pool is None else candidate_pool
    )
    members = candidate_pool.select("anime_id", "cluster", "slot")
    sizes = candidate_pool.filter("slot = 0").select("cluster", "size")
    list_hash = F.xxhash64(F.lit(seed), "list_id")

    liked = lookup(
        get_top_liked(ratings, threshold=None), title_clusters, "anime_id"
    ).withColumnRenamed("place", "choice")
    seed_candidates = lookup(requests.rows, liked, "user_id").filter(
        "rating >= threshold"
    )
    seed_titles = top_k(
        seed_candidates, ["list_id"], [F.xxhash64(list_hash, "choice")], 1
    )
    seed_titles = seed_titles.selectExpr(
        "list_id", "user_id", "n", "anime_id AS seed_anime_id", "cluster"
    )

    seen = lookup(ratings.select(*PAIR_KEY).distinct(), title_clusters, "anime_id")
    seen_counts = seen.groupBy("user_id", "cluster").agg(F.expr("count(*) AS n_seen"))
    sampling_params = lookup(
        lookup(seed_titles, seen_counts, ["user_id", "cluster"]), sizes, "cluster"
    )
    steps = explode_range(
        sampling_params.withColumn("secret", list_hash),
        F.expr("least(size, n + n_seen)"),
        "step",
    )
    sampled = with_permuted_position(steps, "step", "size", "secret", "slot")
    unseen = exclude_seen(lookup(sampled, members, ["cluster", "slot"]), ratings)
    return requests.cut(unseen, ["step"]).select(
        "list_id", "user_id", "place", "seed_anime_id", "cluster", "anime_id"
    )


def exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the candidate pairs that are not in ``seen``, which is deduplicated map-side first to avoid skew."""
    return candidates.join(
        seen.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_anti"
    ).select(*candidates.columns)
