"""Exact nearest-neighbour search and neighbour-based rating estimation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import clip
from tastemill.operators.neighbours import by_joins, in_task
from tastemill.operators.neighbours.blocks import BlockPlan
from tastemill.operators.neighbours.index import NeighbourIndex
from tastemill.operators.neighbours.similarity import (
    DEFAULT_MEASURES,
    validate_measures,
)
from tastemill.operators.ratings import PAIR_KEY, RATING_SCALE
from tastemill.operators.skew import lookup


def find_nearest_neighbours(
    index: NeighbourIndex,
    subjects: DataFrame | None = None,
    k: int = 40,
    measures: Sequence[str] = DEFAULT_MEASURES,
) -> DataFrame:
    """Find the ``k`` nearest neighbours per measure for every subject, or only for those in ``subjects``.

    Returns ``(<subject>, measure, place, neighbour_id, n_common, similarity)``. Similarities are rounded to nine
    decimals and ties go to the lower id. One shared via is enough to qualify as a neighbour.
    """
    validate_measures(measures)
    query_subjects = (
        index.subjects
        if subjects is None
        else subjects.selectExpr(f"bigint({index.subject}) AS subject")
        .dropna()
        .distinct()
    )
    queries = query_subjects.selectExpr(
        "subject",
        "bigint(NULL) AS via",
        "double(NULL) AS rating",
        "bigint(NULL) AS degree",
    )
    # Similarities do not depend on the mean, so zero it to shrink the packed lists replicated to the blocks.
    plan = BlockPlan.of(
        replace(index, subjects=index.subjects.withColumn("mean", F.lit(0.0))),
        queries,
        k,
    )
    task = partial(
        in_task.nearest,
        hubs=list(index.hubs),
        k=k,
        measures=measures,
        min_support=index.min_support,
    )
    neighbours = plan.run(task, in_task.NEAREST_SCHEMA)
    if not plan.all_fit:
        neighbours = neighbours.unionByName(
            by_joins.nearest(index, plan.wide_questions(), k, measures)
        )
    return neighbours.withColumnsRenamed(
        {"subject": index.subject, "neighbour": "neighbour_id"}
    )


def estimate_from_neighbours(
    index: NeighbourIndex,
    targets: DataFrame,
    ks: Sequence[int] = (40,),
    measures: Sequence[str] = ("msd",),
    scale: tuple[float, float] = RATING_SCALE,
    min_ks: Sequence[int] = (1,),
    condense: Callable[[DataFrame], DataFrame] = lambda estimates: estimates,
) -> DataFrame:
    """Estimate each ``(user_id, anime_id[, rating])`` once per ``measure``, ``k`` and ``min_k``, from one ranking.

    An estimate is the subject's mean plus the similarity-weighted deviation of the k nearest neighbours that rated
    the via. It falls back to the mean if fewer than ``min_k`` neighbours have positive similarity. If the user or
    title is unknown, it falls back to the global mean and sets ``was_impossible``.

    Materialize ``targets`` first, as it is read repeatedly. Large searches materialize their estimates in batches. If
    only aggregates are needed, ``condense`` aggregates each batch before it is stored, and the results are unioned.
    """
    validate_measures(measures)
    ks = sorted(set(ks))
    rating_expr = "rating" if "rating" in targets.columns else "NULL"
    queries = targets.selectExpr(
        f"bigint({index.subject}) AS subject",
        f"bigint({index.via}) AS via",
        f"double({rating_expr}) AS rating",
    )
    plan = BlockPlan.of(
        index,
        lookup(queries.dropna(subset=["subject", "via"]), index.vias, "via", "left"),
        ks[-1],
    )
    task = partial(
        in_task.offsets,
        hubs=list(index.hubs),
        ks=ks,
        measures=measures,
        min_support=index.min_support,
    )

    def postprocess(offsets: DataFrame) -> DataFrame:
        return condense(_compute_estimates(index, offsets, ks, min_ks, scale))

    result = plan.run(task, in_task.OFFSETS_SCHEMA, postprocess)
    if not plan.all_fit:
        result = result.unionByName(
            postprocess(by_joins.offsets(index, plan.wide_questions(), ks, measures))
        )
    return result


def _compute_estimates(
    index: NeighbourIndex,
    offsets: DataFrame,
    ks: Sequence[int],
    min_ks: Sequence[int],
    scale: tuple[float, float],
) -> DataFrame:
    offsets_per_k = offsets.selectExpr(
        "*", "posexplode(offsets) AS (at, offset)"
    ).selectExpr(
        "*",
        f"array({', '.join(map(str, ks))})[at] AS k",
        f"explode(array({', '.join(map(str, sorted(set(min_ks))))})) AS min_k",
        "mean IS NULL OR degree IS NULL AS was_impossible",
    )
    estimate = F.when(F.col("was_impossible"), F.lit(index.global_mean)).otherwise(
        F.expr("mean + IF(least(n_found, k) >= min_k, offset, 0)")
    )
    return offsets_per_k.withColumnsRenamed(
        {"subject": index.subject, "via": index.via}
    ).select(
        *PAIR_KEY,
        "rating",
        "measure",
        "k",
        "min_k",
        clip(estimate, scale).alias("estimate"),
        F.expr("least(n_found, k) AS n_neighbours"),
        "was_impossible",
    )
