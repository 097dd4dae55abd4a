"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.texts import CONFLICTING_COLUMN_NAMES, SCHEMA


@pytest.fixture(scope="package", autouse=True)
def small_batches(spark):
    """Use small Arrow batches so that tests exercise batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture(scope="package")
def documents(frame):
    """Return a ``documents(rows)`` DataFrame factory that adds extra columns to expose name collisions."""

    def make_documents(rows, schema: str = SCHEMA) -> DataFrame:
        return frame(rows, schema).withColumns(
            {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
        )

    return make_documents
