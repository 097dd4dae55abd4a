"""Aggregate tables updated from a stream of ratings files: user profiles, user segments and rating distributions.

Each micro-batch first appends previously unseen lines to a log. The table then applies all log entries after the
offset recorded in its own last commit. This gives exactly-once processing across any interruption or replay.

The user tables are too large to rewrite for each batch. Instead, a new ``revision`` is appended for each affected
user, and :func:`read_current_users` returns the latest one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.operators.kmeans.centroids import Centroids
from tastemill.operators.ranking import get_latest_per_key
from tastemill.operators.ratings import filter_active_ratings
from tastemill.operators.skew import hint_shuffle_hash, assign_salt
from tastemill.operators.user_profiles import (
    merge_totals,
    profile_columns,
    compute_type_totals,
)
from tastemill.runtime import held, store, compute_task_count
from tastemill.sources.drops import RATINGS
from tastemill.sources.warehouse import Table, Warehouse
from tastemill.streaming.ingest import ingest_batch
from tastemill.streaming.runner import run_stream

REVISIONS_BEFORE_COMPACTION = 16
# Users are stored sorted by bucket, so a batch can skip the row groups of unaffected buckets.
USER_BUCKETS = 1024
# A sort task holds the sums and means of all its users, so the task count scales with the table size.
USERS_WORTH_A_TASK = 20_000
MOST_USERS_PER_TASK = 250_000


def maintain_user_profiles(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each user's type profile in ``user_profile_revisions``.

    The first run bootstraps from the stored ratings, so the stream must not contain lines already among them.
    """
    return _maintain_user_revisions(
        warehouse,
        "user_profile_revisions",
        files,
        every,
        lambda profiles_df: profiles_df,
    )


def maintain_user_segments(
    warehouse: Warehouse,
    files: DataFrame,
    centroids: Centroids,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each user's current ``cluster`` and initial ``previous_cluster`` in ``user_segment_revisions``."""

    def assign_clusters(profiles_df: DataFrame) -> DataFrame:
        assigned_df = centroids.assign(profiles_df).drop("distance")
        is_first_run = "previous_cluster" not in profiles_df.columns
        return (
            assigned_df.withColumn("previous_cluster", F.col("cluster"))
            if is_first_run
            else assigned_df
        )

    return _maintain_user_revisions(
        warehouse,
        "user_segment_revisions",
        files,
        every,
        assign_clusters,
        carry=["previous_cluster"],
    )


def read_current_users(table: Table) -> DataFrame:
    """Return the latest row for each user in a revisions table."""
    revisions_df = table.read()
    latest_df = (
        _get_latest_revisions(revisions_df, _count_revisions(table))
        if len(table.current()) > 1
        else revisions_df
    )
    return latest_df.drop("revision", "bucket")


def maintain_rating_distribution(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``rating_distribution``: the count and share of each rating value per day and title type."""
    table = warehouse["rating_distribution"]
    group_keys = ["file_date", "type", "rating"]
    table.create_if_absent(
        "file_date date, type string, rating int, n bigint, share double"
    )

    def update_table(pending_df: DataFrame, log_offset: int) -> None:
        delta_df = filter_active_ratings(
            pending_df, warehouse["catalog"].read(), ["type"]
        ).selectExpr(*group_keys, "1L AS n")
        counts_df = (
            table.read()
            .drop("share")
            .unionByName(delta_df)
            .groupBy(*group_keys)
            .agg(F.sum("n").alias("n"))
        )
        share = F.col("n") / F.sum("n").over(Window.partitionBy("file_date", "type"))
        table.replace(counts_df.withColumn("share", share), logged=log_offset)

    return _run_aggregate_stream(
        warehouse, "rating_distribution", files, every, update_table
    )


def _maintain_user_revisions(
    warehouse: Warehouse,
    name: str,
    files: DataFrame,
    every: str | None,
    enrich: Callable[[DataFrame], DataFrame],
    carry: Sequence[str] = (),
) -> StreamingQuery:
    """Append a new revision for each user affected by a batch, and periodically compact old revisions.

    ``enrich`` adds columns to the profiles. Columns listed in ``carry`` are copied from the user's previous revision.
    """
    table = warehouse[name]
    bucket = assign_salt(F.lit(USER_BUCKETS), "user_id")

    def build_revision(totals_df: DataFrame, revision: int) -> DataFrame:
        enriched_df = enrich(totals_df.withColumns(profile_columns()))
        return enriched_df.withColumns({"revision": F.lit(revision), "bucket": bucket})

    def overwrite_table(users: DataFrame) -> None:
        with held(lambda: store(users)) as (stored_df, metrics):
            partitioned_df = stored_df.repartitionByRange(
                _compute_user_task_count(stored_df, metrics["n_rows"]),
                "bucket",
                "user_id",
            )
            table.replace(partitioned_df.sortWithinPartitions("bucket", "user_id"))

    if not table.exists():
        overwrite_table(
            build_revision(
                compute_type_totals(
                    warehouse["ratings"].read(), warehouse["catalog"].read()
                ),
                0,
            )
        )

    def update_table(pending_df: DataFrame, log_offset: int) -> None:
        delta_df, metrics = store(
            compute_type_totals(pending_df, warehouse["catalog"].read()),
            buckets=F.collect_set(bucket),
        )
        candidates_df = table.read().filter(
            f"bucket IN ({', '.join(map(str, metrics['buckets'] or [-1]))})"
        )
        max_revisions = min(
            metrics["n_rows"] * len(table.current()), _count_revisions(table)
        )
        previous_df = _get_latest_revisions(
            candidates_df.join(
                hint_shuffle_hash(delta_df, metrics["n_rows"]), "user_id", "left_semi"
            ),
            max_revisions,
        )
        table.append(
            build_revision(merge_totals(previous_df, delta_df, carry), log_offset),
            logged=log_offset,
        )
        if len(table.current()) > REVISIONS_BEFORE_COMPACTION:
            overwrite_table(
                _get_latest_revisions(table.read(), _count_revisions(table))
            )

    return _run_aggregate_stream(warehouse, name, files, every, update_table)


def _get_latest_revisions(revisions_df: DataFrame, n_rows: int) -> DataFrame:
    """Return the latest revision for each user, assuming few revisions per user.

    Large inputs are repartitioned first; otherwise each task would sort its entire input split.
    """
    if n_rows > MOST_USERS_PER_TASK:
        revisions_df = revisions_df.repartition(
            _compute_user_task_count(revisions_df, n_rows), "user_id"
        )
    return get_latest_per_key(revisions_df, ["user_id"], "revision")


def _count_revisions(table: Table) -> int:
    return sum(commit.facts.get("n_rows", 0) for commit in table.current())


def _compute_user_task_count(users: DataFrame, n_rows: int) -> int:
    return compute_task_count(
        users.sparkSession, n_rows, USERS_WORTH_A_TASK, MOST_USERS_PER_TASK
    )


def _run_aggregate_stream(
    warehouse: Warehouse,
    name: str,
    files: DataFrame,
    every: str | None,
    update_table: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    log_table = warehouse[f"{name}_lines"].create_if_absent(
        f"file_date date, {RATINGS.line_schema}"
    )

    def append_to_log(lines_df: DataFrame, label: str, dates: Sequence[date]) -> None:
        valid_df = lines_df.filter(
            "user_id IS NOT NULL AND rating > 0 AND NOT extra_fields"
        ).drop("extra_fields")
        log_table.append(valid_df, label, dates=dates)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_batch(warehouse, f"{name}_lines", batch_df, batch_id, append_to_log)
        last_offset = warehouse[name].fact("logged", 0)
        if pending_commits := [
            commit
            for commit in log_table.current()
            if commit.number > last_offset and commit.facts.get("n_rows")
        ]:
            update_table(log_table.read(pending_commits), pending_commits[-1].number)

    return run_stream(files, process_batch, log_table, "files", every)
