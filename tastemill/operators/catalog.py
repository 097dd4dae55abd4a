"""Clean catalog snapshots and merge them into the stored catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.cleaning import (
    ENTITY_RULES,
    blank_where,
    has_extra_fields,
    null_if_missing,
    replace_entities,
    parse_integer,
)
from tastemill.operators.constraints import CATALOG_TABLE
from tastemill.operators.ranking import get_latest_per_key

# Placeholders that suppliers use for an unknown genre or episode count, and for a missing synopsis.
UNKNOWN = "Unknown"
SYNOPSIS_PLACEHOLDER = "No synopsis"

ATTRIBUTES = ("name", "genre", "type", "episodes", "synopsis")
SNAPSHOT_KEY = ["file_date", "anime_id"]


def get_latest_synopses(synopsis_lines: DataFrame) -> DataFrame:
    """Return the latest synopsis record per date and title, with missing-value markers converted to null."""
    lines = synopsis_lines.filter("mal_id IS NOT NULL").select(
        "file_date",
        "line_no",
        F.col("mal_id").alias("anime_id"),
        null_if_missing("genres").alias("genres"),
        null_if_missing("sypnopsis").alias("synopsis"),
        has_extra_fields(synopsis_lines).alias("cut_synopsis"),
    )
    return get_latest_per_key(lines, SNAPSHOT_KEY, "line_no").drop("line_no")


def clean_synopsis(
    text: Column, rules: Sequence[tuple[str, str]] = ENTITY_RULES
) -> Column:
    """Replace entities in a synopsis. Missing and placeholder values become empty strings."""
    return replace_entities(
        blank_where(text, text.contains(SYNOPSIS_PLACEHOLDER)), rules
    )


def prepare_snapshots(
    catalog_lines: DataFrame,
    synopsis_lines: DataFrame,
    rules: Sequence[tuple[str, str]] = ENTITY_RULES,
) -> DataFrame:
    """Join the latest catalog and synopsis records into one cleaned row per date and title.

    The genre falls back to the synopsis feed only when it is missing, not when it is ``Unknown``. ``bad_episodes``
    flags an episode count that is present but invalid, and ``extra_fields`` flags too many fields in either record.
    Values are not trimmed or truncated. Each feed is shuffled once, and the join reuses that partitioning.
    """
    lines = catalog_lines.filter("anime_id IS NOT NULL").withColumns(
        {
            column: null_if_missing(column)
            for column in ("name", "genre", "type", "episodes")
        }
    )
    titles = get_latest_per_key(lines, SNAPSHOT_KEY, "line_no").join(
        get_latest_synopses(synopsis_lines), SNAPSHOT_KEY, "left"
    )
    genre = F.coalesce("genre", "genres")
    episodes = parse_integer("episodes", "smallint", signed=False)
    return titles.select(
        *SNAPSHOT_KEY,
        "line_no",
        replace_entities(F.col("name"), rules).alias("name"),
        replace_entities(blank_where(genre, genre == UNKNOWN), rules).alias("genre"),
        F.expr("coalesce(type, '') AS type"),
        episodes.alias("episodes"),
        clean_synopsis(F.col("synopsis"), rules).alias("synopsis"),
        (
            F.isnull(episodes) & (F.coalesce("episodes", F.lit(UNKNOWN)) != UNKNOWN)
        ).alias("bad_episodes"),
        (has_extra_fields(lines) | F.coalesce("cut_synopsis", F.lit(False))).alias(
            "extra_fields"
        ),
    )


def snapshot_rules() -> dict[str, Column]:
    """Return violation predicates for the warehouse constraints that a prepared row can still fail."""
    return {
        "null_name": F.isnull("name"),
        **CATALOG_TABLE.length_rules(),
        "bad_episodes": F.col("bad_episodes"),
    }


def validate_snapshots(prepared: DataFrame) -> DataFrame:
    """Add ``reason``: the first constraint that a prepared row violates, or null if the row is valid."""
    rules = {"extra_fields": F.col("extra_fields"), **snapshot_rules()}
    reason = F.coalesce(*(F.when(violated, rule) for rule, violated in rules.items()))
    return prepared.withColumn("reason", reason).drop("bad_episodes", "extra_fields")


def merge_snapshots(
    catalog: DataFrame, validated: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Merge daily snapshots and return the full catalog as of each of ``days``, identified by ``snapshot_date``.

    A valid row is upserted, nulls included, and clears its title's deleted flag. A title missing from a snapshot
    keeps its values and is soft-deleted. A rejected row leaves its title unchanged.
    ``last_loaded``, also present in ``catalog``, is the date of the title's latest valid row.

    Titles are independent, so a single join covers any number of days, with at most one row per title and day.
    If ``catalog`` is bucketed by title it is not shuffled, and the result keeps the same bucketing.
    """
    columns = ", ".join(ATTRIBUTES)
    valid_row = F.expr(
        f"IF(reason IS NULL, struct(step, {columns}, false AS deleted, file_date AS last_loaded), NULL)"
    )
    by_title = _with_day_step(validated, days).groupBy("anime_id")
    updates = by_title.agg(
        F.collect_list("step").alias("listed_at"),
        F.collect_list(valid_row).alias("later"),
    )
    existing = catalog.selectExpr(
        "anime_id",
        f"array(struct(0 AS step, {columns}, deleted, last_loaded)) AS first",
    )
    histories = existing.join(updates, "anime_id", "full").selectExpr(
        "anime_id",
        "array_append(coalesce(listed_at, array()), 0) AS listed_at",
        "sort_array(concat(coalesce(first, array()), coalesce(later, array()))) AS states",
    )
    # Each existing or upserted row is effective from its own step until the title's next upsert.
    intervals = histories.selectExpr(
        "anime_id", "listed_at", "states.step AS steps", "inline(states)"
    ).selectExpr(
        "*",
        f"coalesce(get(steps, int(array_position(steps, step))), {len(days) + 1}) AS replaced_at",
        f"array_min(array_except(sequence(step, {len(days) + 1}), listed_at)) AS unlisted_at",
    )
    return (
        intervals.withColumn(
            "version", F.expr("explode(sequence(step, replaced_at - 1))")
        )
        .filter("version > 0")
        .selectExpr(
            f"element_at({_date_array_sql(days)}, version) AS snapshot_date",
            "anime_id",
            *ATTRIBUTES,
            "deleted OR version >= unlisted_at AS deleted",
            "last_loaded",
        )
    )


def find_first_known_steps(
    catalog: DataFrame, validated: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return ``(anime_id, known_after)``: how many of ``days`` must be merged before each title is in the catalog."""
    existing = catalog.selectExpr("anime_id", "0 AS known_after")
    if not days:
        return existing
    upserted = (
        _with_day_step(validated, days)
        .filter("reason IS NULL")
        .select("anime_id", "step")
    )
    return (
        existing.union(upserted)
        .groupBy("anime_id")
        .agg(F.expr("min(known_after) AS known_after"))
    )


def filter_active_titles(catalog: DataFrame) -> DataFrame:
    """Filter out soft-deleted titles."""
    return catalog.filter("NOT deleted")


def get_title_names(catalog: DataFrame) -> DataFrame:
    """Return ``(anime_id, anime_name)`` for the titles eligible for recommendation."""
    return filter_active_titles(catalog).selectExpr("anime_id", "name AS anime_name")


def _with_day_step(validated: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter to the given days and add ``step``, the 1-based position of each row's date in ``days``."""
    return validated.withColumn(
        "step", F.expr(f"int(array_position({_date_array_sql(days)}, file_date))")
    ).filter("step > 0")


def _date_array_sql(days: Sequence[date]) -> str:
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return f"array({date_literals})"
