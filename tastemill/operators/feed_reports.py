"""Read-only reports on the contents of the feeds and the effect that loading them would have.

When ratings are joined to a small set of titles, the titles are materialized first. Spark then knows their size and
can broadcast them, instead of shuffling all ratings to find out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.cleaning import null_if_missing
from tastemill.operators.catalog import (
    SNAPSHOT_KEY,
    SYNOPSIS_PLACEHOLDER,
    prepare_snapshots,
    snapshot_rules,
)
from tastemill.operators.constraints import (
    CATALOG_TABLE,
    count_duplicate_keys,
    count_rule_violations,
)
from tastemill.operators.ratings import (
    PAIR_KEY,
    RATING_SCALE,
    validate_ratings,
    deduplicate_lines,
    collect_file_dates,
    filter_rated_lines,
)
from tastemill.operators.skew import isolated_lookup
from tastemill.runtime import materialize

# Audit rules whose violations would not fail a database constraint.
NON_BLOCKING_RULES = ("off_scale_rating", "repeated_pair", "hidden_rating")


def get_listed_titles(catalog_lines: DataFrame) -> DataFrame:
    """Return the distinct ``(file_date, anime_id)`` pairs listed in the snapshots."""
    return catalog_lines.filter("anime_id IS NOT NULL").select(*SNAPSHOT_KEY).distinct()


def filter_to_listed_titles(
    lines: DataFrame, catalog_lines: DataFrame, title_column: str = "anime_id"
) -> DataFrame:
    """Deduplicate feed lines and keep those whose title is in the snapshot with the same file date."""
    listed = get_listed_titles(catalog_lines).withColumnRenamed(
        "anime_id", title_column
    )
    return isolated_lookup(
        deduplicate_lines(lines), listed, ["file_date", title_column], "left_semi"
    )


def detect_key_changes(catalog_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the change each snapshot would make to each title in date order: insert, update, revive or delete.

    No snapshot is applied. Snapshots are numbered as steps from 1, with active catalog titles at step 0 and
    soft-deleted ones at -1. The change type is derived from the title's previous step, and a deletion from a gap
    after a step in which it appears.
    """
    dates = F.lit(
        collect_file_dates(catalog_lines.filter("anime_id IS NOT NULL"))
    ).cast("array<date>")
    listed = get_listed_titles(catalog_lines).select(
        "anime_id", F.array_position(dates, F.col("file_date")).alias("step")
    )
    occurrences = listed.union(catalog.selectExpr("anime_id", "IF(deleted, -1, 0)"))
    title_window = Window.partitionBy("anime_id").orderBy("step")
    changes = occurrences.withColumns(
        {
            "earlier": F.lag("step").over(title_window),
            "later": F.lead("step").over(title_window),
        }
    ).selectExpr(
        "anime_id",
        """stack(2,
            step, CASE WHEN earlier IS NULL THEN 'insert' WHEN earlier = step - 1 THEN 'update' ELSE 'revive' END,
            step + 1, IF(later <=> step + 1, NULL, 'delete')) AS (step, change)""",
    )
    changes = changes.filter(
        F.isnotnull("change") & F.col("step").between(1, F.size(dates))
    )
    return changes.select(
        F.element_at(dates, F.expr("int(step)")).alias("file_date"),
        "anime_id",
        "change",
    )


def constraint_report(catalog_lines: DataFrame, synopsis_lines: DataFrame) -> DataFrame:
    """Return ``(file_date, rule, violations)`` for every snapshot and warehouse constraint, including zero counts."""
    # Group null-id lines by line number, so each counts once even if it was redelivered.
    ids = catalog_lines.groupBy(
        *SNAPSHOT_KEY, F.expr("IF(anime_id IS NULL, line_no, NULL)")
    ).agg(F.expr("min(line_no) < max(line_no) AS duplicate_id"))
    id_flags = ids.selectExpr(
        "file_date", "anime_id IS NULL AS null_id", "duplicate_id"
    )
    value_flags = prepare_snapshots(catalog_lines, synopsis_lines).select(
        "file_date",
        *(is_violated.alias(rule) for rule, is_violated in snapshot_rules().items()),
    )
    flags = id_flags.unionByName(value_flags, allowMissingColumns=True)
    rules = flags.columns[1:]
    counts = flags.groupBy("file_date").agg(
        *(F.expr(f"count_if({rule}) AS {rule}") for rule in rules)
    )
    return counts.unpivot("file_date", rules, "rule", "violations")


def reject_report(rating_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the lines of each ratings file that would be accepted, and those rejected for each reason."""
    lines = rating_lines.groupBy(*rating_lines.columns).agg(
        F.expr("count(*) AS copies")
    )
    counts = (
        "count(*) AS n_lines",
        "sum(copies - 1) AS n_redelivered",
        "count_if(reason = 'unrated') AS n_unrated",
        "count_if(reason = 'unknown_title') AS n_unknown_title",
        "count_if(reason = 'no_user') AS n_no_user",
        "count_if(reason IS NULL) AS n_accepted",
        f"count_if(reason IS NULL AND rating > {RATING_SCALE[1]}) AS n_above_scale",
        "count_if(reason IS NULL AND deleted) AS n_hidden",
    )
    return (
        validate_ratings(lines, catalog).groupBy("file_date").agg(*map(F.expr, counts))
    )


def synopsis_coverage(catalog_lines: DataFrame, synopsis_lines: DataFrame) -> DataFrame:
    """Count, per snapshot, titles with a usable synopsis, titles without one by reason, and orphaned synopses."""
    text = null_if_missing("sypnopsis")
    states = ("n_missing", "n_placeholder", "n_usable")
    # Classify the text map-side, so only its index in ``states`` is shuffled.
    state = (
        F.when(text.isNull(), 0)
        .when(text.contains(SYNOPSIS_PLACEHOLDER), 1)
        .otherwise(2)
    )
    synopses = synopsis_lines.select(
        "file_date", F.col("mal_id").alias("anime_id"), "line_no", state.alias("state")
    )
    titles = (
        catalog_lines.selectExpr(*SNAPSHOT_KEY, "true AS listed")
        .unionByName(synopses, allowMissingColumns=True)
        .filter("anime_id IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.expr("count(listed) > 0 AS listed"),
            F.expr("max_by(state, line_no) AS state"),
        )
    )
    counts = (
        "count_if(listed) AS n_titles",
        "count_if(state IS NULL) AS n_no_row",
        *(
            f"count_if(listed AND state = {code}) AS {name}"
            for code, name in enumerate(states)
        ),
        "count_if(NOT listed) AS n_orphans",
    )
    return titles.groupBy("file_date").agg(*map(F.expr, counts))


def find_early_ratings(
    rating_lines: DataFrame, catalog_lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return valid ratings that a daily incremental load drops because they arrive before their title is listed."""
    listed = catalog_lines.filter("anime_id IS NOT NULL")
    unmatched = isolated_lookup(
        listed, catalog.select("anime_id"), "anime_id", "left_anti"
    )
    new_titles = materialize(
        unmatched.groupBy("anime_id").agg(F.expr("min(file_date) AS first_listed"))
    )
    early_ratings = isolated_lookup(rating_lines, new_titles, "anime_id").filter(
        "first_listed > file_date"
    )
    return filter_rated_lines(early_ratings).withColumn(
        "days_early", F.datediff("first_listed", "file_date")
    )


def soft_delete_impact(
    catalog_lines: DataFrame, catalog: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the titles the latest snapshot would soft-delete or restore, with affected rating and user counts."""
    latest_date = (
        catalog_lines.filter("anime_id IS NOT NULL").agg(F.max("file_date")).first()[0]
    )
    latest_titles = get_listed_titles(
        catalog_lines.filter(F.col("file_date") == F.lit(latest_date))
    )
    changed = materialize(
        catalog.filter(F.lit(latest_date is not None))
        .join(latest_titles, "anime_id", "left")
        .filter("deleted = (file_date IS NOT NULL)")
        .selectExpr("anime_id", "IF(deleted, 'restored', 'hidden') AS effect")
    )
    per_user = (
        isolated_lookup(ratings, changed, "anime_id", "left_semi")
        .groupBy(*PAIR_KEY)
        .count()
    )
    per_title = per_user.groupBy("anime_id").agg(
        F.expr("sum(count) AS n_ratings"), F.expr("count(*) AS n_users")
    )
    return changed.join(per_title, "anime_id", "left").fillna(
        0, ["n_ratings", "n_users"]
    )


def warehouse_audit(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``(rule, blocking, violations)`` for database constraints and non-blocking data quality checks."""
    flags = catalog.groupBy("anime_id").agg(F.expr("max(deleted) AS deleted"))
    rating_counts = (
        ratings.groupBy("anime_id", "rating").count().join(flags, "anime_id", "left")
    )
    rating_rules = {
        "orphan_rating": F.isnull("deleted"),
        "off_scale_rating": ~F.col("rating").between(*RATING_SCALE),
        "hidden_rating": F.col("deleted"),
    }
    reports = (
        count_duplicate_keys(catalog, ["anime_id"], "duplicate_title_id"),
        count_duplicate_keys(ratings, ["rating_id"], "duplicate_rating_id"),
        count_rule_violations(catalog, CATALOG_TABLE.length_rules()),
        count_rule_violations(rating_counts, rating_rules, F.col("count")),
        count_duplicate_keys(ratings, PAIR_KEY, "repeated_pair"),
    )
    findings = reduce(DataFrame.unionByName, reports)
    return findings.select(
        "rule",
        (~F.col("rule").isin(*NON_BLOCKING_RULES)).alias("blocking"),
        "violations",
    )
