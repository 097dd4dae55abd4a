"""Approximate nearest neighbours for every subject, at a cost that grows only with the number of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.neighbours.index import NeighbourIndex
from tastemill.operators.neighbours.search import find_nearest_neighbours
from tastemill.operators.neighbours.similarity import (
    neighbour_sort_order,
    compute_similarities,
)
from tastemill.operators.ranking import top_k
from tastemill.operators.skew import isolated_lookup, lookup
from tastemill.runtime import materialize, store


def approx_nearest_neighbours(
    index: NeighbourIndex, k: int = 5, quality: float = 0.9, n_probes: int = 3
) -> DataFrame:
    """Find up to ``k`` neighbours per subject whose msd similarities sum to at least ``quality`` times the optimum.

    Exact similarities are computed for a few likely candidates per subject. No similarity exceeds 1, and that bound
    is enough to verify the quality target for most subjects. The rest fall back to the exact search.
    Returns ``(<subject>, place, neighbour_id, n_common, similarity)``.
    """
    ratings = index.ratings.drop("degree")
    # Scan the shorter of each pair's rating lists and look up each via in the longer one.
    pairs = _generate_candidate_pairs(index, k, n_probes).selectExpr(
        "subject",
        "neighbour",
        "IF(n_rated < their_n_rated, subject, neighbour) AS shorter",
        "IF(n_rated < their_n_rated, neighbour, subject) AS longer",
    )
    shorter_ratings = pairs.join(
        ratings.selectExpr("subject AS shorter", "via", "rating"), "shorter"
    )
    longer_ratings = ratings.selectExpr(
        "subject AS longer", "via", "rating AS their_rating"
    )
    # Partition by subject so that the pair aggregation and the ranking share one shuffle.
    co_ratings = lookup(shorter_ratings, longer_ratings, ["longer", "via"]).repartition(
        "subject"
    )
    similarities = compute_similarities(co_ratings, ["msd"], index.min_support)
    top_neighbours = top_k(similarities, ["subject"], neighbour_sort_order(), k)
    approx_neighbours = materialize(
        top_neighbours.selectExpr(
            f"subject AS {index.subject}",
            "place",
            "neighbour AS neighbour_id",
            "n_common",
            "similarity",
        )
    )

    verified = (
        approx_neighbours.groupBy(index.subject)
        .agg(F.expr("sum(similarity) AS total"))
        .filter(F.col("total") >= quality * k)
    )
    all_subjects = index.subjects.selectExpr(f"subject AS {index.subject}")
    unverified, stats = store(all_subjects.join(verified, index.subject, "left_anti"))
    if not stats["n_rows"]:
        return approx_neighbours
    exact_neighbours = find_nearest_neighbours(index, unverified, k, ["msd"]).drop(
        "measure"
    )
    return approx_neighbours.join(unverified, index.subject, "left_anti").unionByName(
        exact_neighbours
    )


def _generate_candidate_pairs(
    index: NeighbourIndex, k: int, n_probes: int
) -> DataFrame:
    """Return candidate pairs as ``(subject, n_rated, neighbour, their_n_rated)``.

    Subjects that gave a via the same rounded rating and rated little else are likely to agree on all shared vias. So
    each ``(via, grade)`` bucket keeps the raters with the fewest ratings, and each subject probes its best buckets.
    """
    rating_counts = index.subjects.select("subject", "n_rated")
    graded = lookup(index.ratings, rating_counts, "subject").selectExpr(
        "subject", "n_rated", "via", "rint(rating) AS grade"
    )
    buckets = materialize(
        top_k(graded, ["via", "grade"], ["n_rated", "subject"], k + 1)
        .groupBy("via", "grade")
        .agg(
            F.expr(
                "collect_list(struct(subject AS neighbour, n_rated AS their_n_rated)) AS lightest"
            ),
            F.expr("count(*) AS n_lightest"),
            F.expr("sum(n_rated) AS bulk"),
        )
    )
    # Select buckets by their statistics alone, so the rater arrays are copied only to the subjects that probe them.
    bucket_stats = isolated_lookup(graded, buckets.drop("lightest"), ["via", "grade"])
    probes = top_k(
        bucket_stats, ["subject"], [F.desc("n_lightest"), "bulk", "via"], n_probes
    )
    candidates = lookup(
        probes, buckets.select("via", "grade", "lightest"), ["via", "grade"]
    ).repartition("subject")
    return (
        candidates.selectExpr("subject", "n_rated", "inline(lightest)")
        .filter("subject != neighbour")
        .distinct()
    )
