"""Backfill ratings from archived CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.ratings import validate_ratings
from tastemill.plans.loads import append_ratings
from tastemill.runtime import materialize, scratch_scope, run_concurrently
from tastemill.sources.archive import scan_ratings, find_unusable_files
from tastemill.sources.drops import RATINGS
from tastemill.sources.warehouse import Commit, Warehouse

RECORD_KEY = ["object_key", "record_no"]
RECORD_LINEAGE = "object_key string, record_no int"


def backfill_ratings(warehouse: Warehouse, files: DataFrame) -> int:
    """Append the valid records from archived ratings files that are not yet loaded, and return the record count.

    Rejected records go to ``archive_quarantine`` with a reason. ``archive_files_read`` tracks the processed files,
    with a reason for any that are unusable. All new files are loaded in one pass and published together.
    """
    ledger = warehouse["archive_files_read"]
    completed_labels = [commit.label for commit in _get_backfill_commits(warehouse)]
    # An interrupted run leaves no ratings commit, so the next run reuses its label and retries the load.
    label = f"backfill {len(completed_labels) + 1}"
    new_files = files.filter(RATINGS.date_in("object_key").isNotNull())
    if completed_labels:
        new_files = new_files.join(
            ledger.read([ledger.find(completed) for completed in completed_labels]),
            "object_key",
            "left_anti",
        )
    unusable_files = find_unusable_files(new_files, RATINGS).drop("record_no")
    with scratch_scope():
        records, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(scan_ratings(new_files)),
            lambda: ledger.append(
                new_files.select("object_key").join(
                    unusable_files, "object_key", "left"
                ),
                label,
            ),
        )
        validated = validate_ratings(records, warehouse["catalog"].read())
        validated = validated.withColumn(
            "reason", F.expr("IF(status = 'ok', reason, status)")
        )
        commit = append_ratings(
            warehouse, validated, RECORD_KEY, label, "archive_quarantine", backfill=True
        )
    return commit.facts["n_accepted"]


def read_backfilled_ratings(warehouse: Warehouse) -> DataFrame:
    """Read the ratings backfilled from the archive, with their source file and record number."""
    return warehouse["ratings"].read(_get_backfill_commits(warehouse), RECORD_LINEAGE)


def _get_backfill_commits(warehouse: Warehouse) -> list[Commit]:
    return [
        commit
        for commit in warehouse["ratings"].current()
        if commit.facts.get("backfill")
    ]
