"""Parquet input tables for the built-in corpus queries.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
* ``labels``: ``doc_id`` and binary (0 or 1) ``quality`` and ``toxic`` labels for a subset of the documents.
* ``benchmark``: ``item_id`` and ``text`` of the test items that must not leak into the training data.
* ``pages``: ``page_id``, ``url`` and ``html``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out() -> Column:
    """Return a predicate for the holdout set, the third of documents whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())
