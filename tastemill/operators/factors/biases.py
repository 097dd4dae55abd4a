"""Estimate user and title biases relative to the global mean rating."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.ratings import PAIR_KEY
from tastemill.operators.skew import isolated_lookup
from tastemill.runtime import materialize

MAX_BROADCAST_BIASES = 1_000_000
SWEEPS_PER_PLAN = 2


class Biases(NamedTuple):
    """Fitted biases. ``table`` has columns ``(kind, id, n_ratings, bias)``, where kind is 'user' or 'title'."""

    table: DataFrame
    global_mean: float
    n_ratings: int


def materialize_by_user(ratings: DataFrame) -> DataFrame:
    """Materialize ratings range-partitioned and sorted by user, for iterative fitting.

    Co-locating each user's rows lets map-side aggregation reduce them to one. Including ``rating_id`` in the
    partitioning key still splits a skewed user across partitions.
    """
    partitioned = ratings.repartitionByRange(
        "user_id", "rating_id"
    ).sortWithinPartitions("user_id")
    return materialize(partitioned.select(*PAIR_KEY, "rating"))


def fit_biases(
    ratings: DataFrame, reg_param: float = 0.08, n_sweeps: int = 10
) -> Biases:
    """Fit title and user biases by alternately setting each to its regularized mean residual.

    ``ratings`` is scanned twice per sweep, so pass a materialized DataFrame. Biases are broadcast if their estimated
    count is small enough, which avoids shuffling the ratings. Otherwise they use a shuffle join, and the sweeps in one
    query plan reuse the same two shuffles of the ratings.
    """
    if n_sweeps < 1:
        raise ValueError("biases need at least one sweep")
    summary = ratings.agg(
        F.expr("coalesce(avg(double(rating)), 0D) AS mean"),
        F.expr("count(*) AS n"),
        *(
            F.expr(f"approx_count_distinct(xxhash64({key}), 0.1) AS {key}")
            for key in PAIR_KEY
        ),
    ).first()
    centred = ratings.selectExpr(*PAIR_KEY, f"rating - {summary.mean!r}D AS residual")

    def update_biases(
        key: str, fixed_key: str, fixed_biases: DataFrame | None
    ) -> DataFrame:
        df, residual = centred, "residual"
        if fixed_biases is not None:
            fixed_biases = fixed_biases.select(fixed_key, "bias")
            fixed_biases = (
                F.broadcast(fixed_biases)
                if summary[fixed_key] <= MAX_BROADCAST_BIASES
                else fixed_biases
            )
            df = isolated_lookup(centred, fixed_biases, fixed_key)
            residual = "residual - bias"
        bias = f"sum({residual}) / ({1 + reg_param!r}D * count(*)) AS bias"
        return df.groupBy(key).agg(F.expr("count(*) AS n_ratings"), F.expr(bias))

    user_biases = None
    for sweeps_left in reversed(range(n_sweeps)):
        title_biases = update_biases("anime_id", "user_id", user_biases)
        if sweeps_left % SWEEPS_PER_PLAN == 0:
            title_biases = materialize(title_biases)
        user_biases = update_biases("user_id", "anime_id", title_biases)
    table = user_biases.selectExpr(
        "'user' AS kind", "bigint(user_id) AS id", "n_ratings", "bias"
    ).union(title_biases.selectExpr("'title'", "bigint(anime_id)", "n_ratings", "bias"))
    return Biases(table, summary.mean, summary.n)
