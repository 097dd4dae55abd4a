"""Validation of incoming ratings, and views of stored ratings used by analyses and models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.cleaning import has_extra_fields
from tastemill.operators.catalog import filter_active_titles
from tastemill.operators.ranking import number_rows
from tastemill.operators.skew import isolated_lookup, lookup, group_by_high_cardinality
from tastemill.runtime import materialize, run_concurrently

RATING_SCALE = (1, 10)
LINE_KEY = ["file_date", "line_no"]
PAIR_KEY = ["user_id", "anime_id"]


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines. Redelivered lines are exact copies, so distinct() with map-side aggregation is enough."""
    return lines.distinct()


def collect_file_dates(lines: DataFrame) -> list[date]:
    """Collect the distinct file dates, oldest first. The result is bounded by the number of days, not of lines."""
    return sorted(
        row.file_date for row in lines.select("file_date").distinct().collect()
    )


def filter_rated_lines(lines: DataFrame) -> DataFrame:
    """Return the deduplicated lines that have a user ID and a positive rating."""
    return deduplicate_lines(lines.filter("user_id IS NOT NULL AND rating > 0"))


def rejection_reason(lines: DataFrame, title_is_known: str) -> Column:
    """Return each line's rejection reason, or null if it is valid. Ratings are not checked against an upper bound."""
    return (
        F.when(has_extra_fields(lines), "extra_fields")
        .when(F.expr("rating IS NULL OR rating <= 0"), "unrated")
        .when(F.expr(f"({title_is_known}) IS NOT TRUE"), "unknown_title")
        .when(F.isnull("user_id"), "no_user")
    )


def validate_ratings(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the title's ``deleted`` flag and any rejection ``reason``. Deleted titles pass, as they may be restored."""
    flagged = lookup(lines, catalog.select("anime_id", "deleted"), "anime_id", "left")
    return flagged.withColumn("reason", rejection_reason(lines, "deleted IS NOT NULL"))


def filter_active_ratings(
    ratings: DataFrame, catalog: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the ratings of active (non-deleted) titles, joined with the given title ``attributes``."""
    return isolated_lookup(
        ratings,
        filter_active_titles(catalog).select("anime_id", *attributes),
        "anime_id",
    )


def count_active_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return active ratings as ``(rating, n, genre, type, episodes)``, where each row represents ``n`` ratings.

    Aggregating before the join reduces each title to a few rows, regardless of its popularity.
    """
    counts = ratings.groupBy("anime_id", "rating").agg(F.expr("count(*) AS n"))
    return filter_active_ratings(counts, catalog, ["genre", "type", "episodes"]).drop(
        "anime_id"
    )


def to_ratings_schema(
    rows: DataFrame,
    user_col: str = "user_id",
    title_col: str = "anime_id",
    rating_col: str = "rating",
) -> DataFrame:
    """Convert any ratings table with integer IDs to the schema the models expect.

    Rows with missing values are dropped, and ``rating_id`` is generated if the table lacks it.
    """
    projections = (
        f"bigint(`{user_col}`) AS user_id",
        f"bigint(`{title_col}`) AS anime_id",
        f"`{rating_col}` AS rating",
    )
    if "rating_id" in rows.columns:
        return rows.selectExpr("rating_id", *projections).dropna()
    ratings = rows.selectExpr(*projections).dropna()
    # The tiebreaker lets range partitioning split duplicate rows. Their relative order does not affect the result.
    with_ids = ratings.withColumn("_copy", F.monotonically_increasing_id())
    return number_rows(
        materialize(with_ids), with_ids.columns, "rating_id"
    ).rows.select("rating_id", *ratings.columns)


def aggregate_rating_pairs(ratings: DataFrame, n_rows: int = 0) -> DataFrame:
    """Compute the mean rating and ``n_ratings`` per user and title. ``n_rows`` is an estimate for partition sizing."""
    pairs = group_by_high_cardinality(ratings, PAIR_KEY, n_rows)
    return pairs.agg(F.expr("avg(rating) AS rating"), F.expr("count(*) AS n_ratings"))


def build_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return :func:`aggregate_rating_pairs` with consecutive 32-bit user and title indexes, assigned in ID order."""

    def build_index(id_col: str, index_col: str) -> DataFrame:
        numbered = number_rows(
            ratings.select(id_col).distinct(), [id_col], index_col, start=0
        ).rows
        return numbered.selectExpr(id_col, f"int({index_col}) AS {index_col}")

    users, titles = run_concurrently(
        ratings.sparkSession,
        lambda: build_index("user_id", "user_index"),
        lambda: build_index("anime_id", "title_index"),
    )
    matrix = lookup(
        lookup(aggregate_rating_pairs(ratings), users, "user_id"), titles, "anime_id"
    )
    return matrix.select(*PAIR_KEY, "user_index", "title_index", "rating", "n_ratings")


def approx_matrix_size(
    ratings: DataFrame, by: str, precision_bits: int = 15
) -> DataFrame:
    """Estimate distinct user, title and pair counts per value of ``by`` and overall, in a single pass.

    Only HyperLogLog sketches are shuffled. The default precision has a standard error of about 0.6%.
    """
    keys = {
        "n_users": "user_id",
        "n_titles": "anime_id",
        "n_pairs": "xxhash64(user_id, anime_id)",
    }
    sketches = ratings.groupBy(by).agg(
        F.expr("count(*) AS n_ratings"),
        *(
            F.expr(f"hll_sketch_agg({key}, {precision_bits}) AS {name}")
            for name, key in keys.items()
        ),
    )
    sketches = materialize(sketches)
    merged = sketches.agg(
        F.expr("coalesce(sum(n_ratings), 0) AS n_ratings"),
        *(F.expr(f"hll_union_agg({name}) AS {name}") for name in keys),
    )
    metric_exprs = (
        "n_ratings",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in keys),
    )
    per_group = sketches.selectExpr(
        f"'{by}' AS scope", f"string({by}) AS {by}", *metric_exprs
    )
    return per_group.union(merged.selectExpr("'all'", "''", *metric_exprs))
