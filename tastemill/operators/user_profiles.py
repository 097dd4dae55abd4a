"""User segmentation features: each user's mean rating per title type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numeric import ratio_half_up
from tastemill.operators.catalog import filter_active_titles
from tastemill.operators.skew import (
    hint_shuffle_hash,
    lookup,
    group_by_high_cardinality,
)

# Title types included in a profile, in column order. Matching is case- and whitespace-sensitive.
PROFILE_TYPES = ("TV", "OVA", "Movie", "Special", "ONA", "Music")

PROFILE_COLUMNS = [f"avg_{title_type.lower()}_rating" for title_type in PROFILE_TYPES]
SUM_COLUMNS = [f"sum_{title_type.lower()}" for title_type in PROFILE_TYPES]
COUNT_COLUMNS = [f"n_{title_type.lower()}" for title_type in PROFILE_TYPES]


def compute_type_totals(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each user's rating sum and count per title type, for active titles only."""
    type_literals = ", ".join(f"'{title_type}'" for title_type in PROFILE_TYPES)
    titles = filter_active_titles(catalog).filter(f"type IN ({type_literals})")
    type_indexes = titles.selectExpr(
        "anime_id", f"tinyint(array_position(array({type_literals}), type) - 1) AS slot"
    )
    ratings_with_type = lookup(
        ratings, hint_shuffle_hash(type_indexes, catalog.count()), "anime_id"
    )
    return group_by_high_cardinality(
        ratings_with_type, ["user_id"], ratings.count()
    ).agg(
        *(
            F.expr(f"sum(IF(slot = {index}, rating, 0)) AS {name}")
            for index, name in enumerate(SUM_COLUMNS)
        ),
        *(
            F.expr(f"count_if(slot = {index}) AS {name}")
            for index, name in enumerate(COUNT_COLUMNS)
        ),
    )


def merge_totals(
    existing: DataFrame, incoming: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum two :func:`compute_type_totals` results per user, preserving ``passthrough_cols`` from ``existing``."""
    sums = (f"sum({name}) AS {name}" for name in (*SUM_COLUMNS, *COUNT_COLUMNS))
    passthrough = (f"max({name}) AS {name}" for name in passthrough_cols)
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*map(F.expr, (*sums, *passthrough)))
    )


def profile_columns() -> dict[str, Column]:
    """Derive ``n_ratings`` and per-type means (two decimals, 0 if unrated) from :func:`compute_type_totals` columns."""
    means = {
        name: ratio_half_up(s, n)
        for name, s, n in zip(PROFILE_COLUMNS, SUM_COLUMNS, COUNT_COLUMNS, strict=True)
    }
    return {"n_ratings": F.expr(" + ".join(COUNT_COLUMNS)), **means}


def build_type_profiles(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one profile per user who rated an active title of one of the ``PROFILE_TYPES``."""
    columns = (column.alias(name) for name, column in profile_columns().items())
    return compute_type_totals(ratings, catalog).select("user_id", *columns)
