"""Neighbour search for wide subjects, whose rating fan-out is too large for one task. Joins distribute the aggregation.

As in the block-based search, hubs are never expanded into their raters: hub ratings are stored as columns, and among
subjects that share only hubs with a query subject, only the lowest ids of each hub class become candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.neighbours.index import NeighbourIndex
from tastemill.operators.neighbours.similarity import (
    neighbour_sort_order,
    aggregate_pair_sums,
    build_similarity_terms,
    with_similarity,
)
from tastemill.operators.ranking import explode_range, number_rows, top_k
from tastemill.operators.skew import explode_salts, isolated_lookup, lookup
from tastemill.runtime import materialize, compute_task_count

RATINGS_PER_TASK = 1_000_000
NEIGHBOUR_PAIR_KEY = ["subject", "neighbour"]


def nearest(
    index: NeighbourIndex, queries: DataFrame, k: int, measures: Sequence[str]
) -> DataFrame:
    """Compute the same result as :func:`tastemill.operators.neighbours.in_task.nearest` using joins."""
    candidates = _find_candidates(index, queries, k, measures).select(
        *NEIGHBOUR_PAIR_KEY, "n_common", "measure", "similarity"
    )
    return top_k(candidates, ["subject", "measure"], neighbour_sort_order(), k)


def offsets(
    index: NeighbourIndex,
    queries: DataFrame,
    ks: Sequence[int],
    measures: Sequence[str],
) -> DataFrame:
    """Compute the same result as :func:`tastemill.operators.neighbours.in_task.offsets` using joins."""
    key_columns = ["subject", "via", "measure"]
    top_neighbours = top_k(
        _find_candidates(index, queries, ks[-1], measures).filter("similarity > 0"),
        key_columns,
        neighbour_sort_order(),
        ks[-1],
    )
    deviations_sql = ", ".join(
        f"sum(IF(place <= {k}, similarity * (their_rating - their_mean), 0)) / sum(IF(place <= {k}, similarity, 0))"
        for k in ks
    )
    neighbour_offsets = top_neighbours.groupBy(*key_columns).agg(
        F.expr("int(count(*)) AS n_found"),
        F.expr(f"array({deviations_sql}) AS offsets"),
    )
    return (
        lookup(
            queries.withColumn("measure", F.explode(F.lit(list(measures)))),
            neighbour_offsets,
            key_columns,
            "left",
        )
        .fillna(0, ["n_found"])
        .withColumn(
            "offsets", F.expr(f"coalesce(offsets, array_repeat(0D, {len(ks)}))")
        )
        .transform(lookup, index.subjects.select("subject", "mean"), "subject", "left")
    )


def _find_candidates(
    index: NeighbourIndex, queries: DataFrame, k: int, measures: Sequence[str]
) -> DataFrame:
    """Return all candidate neighbours for each query, with their similarity, mean and rating of the query's ``via``.

    Query subjects and raters are enriched before pairing, so the pairs are shuffled only to join their pair sums.
    """
    query_subjects = materialize(
        index.subjects.join(queries.select("subject").distinct(), "subject")
    )
    distinct_queries = queries.select("subject", "via", "degree").distinct()
    via_is_null_or_hub = f"(via IS NULL OR {index.via_is_hub})"
    distinct_queries = isolated_lookup(
        distinct_queries,
        query_subjects.select("subject", *index.hub_columns),
        "subject",
    )
    non_hub_ratings = lookup(
        index.ratings.filter(f"NOT {index.via_is_hub}"),
        query_subjects,
        "subject",
        "left_semi",
    )
    pair_sums = materialize(
        aggregate_pair_sums(
            join_raters(index, non_hub_ratings, index.laned_ratings()), measures
        )
    )

    null_or_hub_queries = distinct_queries.filter(via_is_null_or_hub).drop("degree")
    candidate_pairs = pair_sums.select(*NEIGHBOUR_PAIR_KEY)
    if index.hubs:
        hub_query_subjects = query_subjects.dropna(
            "all", subset=index.hub_columns
        ).join(null_or_hub_queries, "subject", "left_semi")
        candidate_pairs = candidate_pairs.union(
            _select_lowest_id_members(index, hub_query_subjects, pair_sums, k)
        ).distinct()
    attribute_columns = ["mean", *index.hub_columns]
    non_hub_queries = distinct_queries.filter(f"NOT {via_is_null_or_hub}")
    enriched_pairs = lookup(
        candidate_pairs,
        index.subjects.selectExpr(*_alias_as_neighbour(attribute_columns)),
        "neighbour",
    )
    candidates = join_raters(
        index, non_hub_queries, index.raters(non_hub_queries), attribute_columns
    )
    candidates = candidates.unionByName(
        lookup(enriched_pairs, null_or_hub_queries, "subject"), allowMissingColumns=True
    )

    with_pair_sums = lookup(
        candidates.filter("subject != neighbour"), pair_sums, NEIGHBOUR_PAIR_KEY, "left"
    )
    hub_terms = [
        build_similarity_terms(F.col(name), F.col(f"their_{name}"), measures)
        for name in index.hub_columns
    ]
    totals = {
        name: sum(
            (F.zeroifnull(terms[name]) for terms in hub_terms), F.zeroifnull(name)
        )
        for name in pair_sums.columns[2:]
    }
    hub_rating_exprs = (
        F.expr(f"IF(via = {hub}, their_hub_{i}, NULL)")
        for i, hub in enumerate(index.hubs)
    )
    with_totals = with_pair_sums.withColumns(
        {**totals, "their_rating": F.coalesce("their_rating", *hub_rating_exprs)}
    )
    valid_candidates = with_totals.filter(
        "n_common > 0 AND (via IS NULL OR their_rating IS NOT NULL)"
    )
    return with_similarity(valid_candidates, measures, index.min_support)


def _select_lowest_id_members(
    index: NeighbourIndex, query_subjects: DataFrame, pair_sums: DataFrame, k: int
) -> DataFrame:
    """Pair each query subject with the lowest-id members of each hub class.

    Selects enough members to leave k after excluding the subject itself and its neighbours in ``pair_sums``.
    """
    members = index.subjects.dropna("all", subset=index.hub_columns)
    members = members.select(
        F.col("subject").alias("neighbour"), F.struct(*index.hub_columns).alias("class")
    )
    members = number_rows(members, ["class", "neighbour"], "place", start=0).rows
    class_ranges = members.groupBy("class").agg(
        F.expr("min(place) AS first_place"), F.expr("count(*) AS size")
    )
    classes, stats = number_rows(class_ranges, [], "class_no", start=0)

    neighbour_counts = (
        lookup(pair_sums, members, "neighbour")
        .groupBy("subject", "class")
        .agg(F.expr("count(*) AS n_met"))
    )
    subject_classes = explode_range(
        query_subjects.select("subject"), F.lit(stats["n_rows"]), "class_no"
    ).join(classes, "class_no")
    n_candidates = F.expr(f"least(size, coalesce(n_met, 0) + {k + 1})")
    positions = explode_range(
        subject_classes.join(neighbour_counts, ["subject", "class"], "left"),
        n_candidates,
        "nth",
    )
    return (
        positions.selectExpr("subject", "first_place + nth AS place")
        .join(members, "place")
        .select(*NEIGHBOUR_PAIR_KEY)
    )


def _alias_as_neighbour(columns: Sequence[str]) -> list[str]:
    return ["subject AS neighbour", *(f"{name} AS their_{name}" for name in columns)]


def join_raters(
    index: NeighbourIndex,
    df: DataFrame,
    raters: DataFrame,
    attribute_columns: Sequence[str] = (),
) -> DataFrame:
    """Join each row to all raters of its ``via``, salted by ``lane``. Rows need a non-hub ``via`` and its ``degree``."""
    raters = raters.selectExpr(
        "via", "lane", *_alias_as_neighbour(["rating", *attribute_columns])
    )
    salted = index.with_lanes(df).withColumn("lane", explode_salts(F.col("lanes")))
    # The join fans out, so set the partition count explicitly instead of relying on the input size.
    n_tasks = compute_task_count(df.sparkSession, index.n_ratings, 1, RATINGS_PER_TASK)
    return (
        salted.repartition(n_tasks, "via", "lane")
        .join(raters, ["via", "lane"])
        .drop("lane", "lanes", "degree")
    )
