"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES_CONFIG_KEY = 4 << 20

_SAMPLE_HASH_BITS = 62


def text_or_empty(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lower-case only A-Z, using the faster built-in ``lower`` for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    return F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of a narrow DataFrame by hashing ``key``, independently of partitioning.

    Rows are pre-filtered within each partition, so the task applying the final limit sees few more than ``max_rows``.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 64 - _SAMPLE_HASH_BITS)
    fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * 2**_SAMPLE_HASH_BITS))
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def aggregate_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Return one ``(id, target)`` row per labelled id, where ``target`` is the mean of its labels."""
    targets_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("target")
    )
    return targets_df.dropna().groupBy("id").agg(F.avg("target").alias("target"))


def arrow_iterator_udf(
    spark: SparkSession,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
) -> Callable[[Column | str], Column]:
    """Create a single-column Arrow UDF from a function that maps an iterator of batches to one value per row."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    _limit_arrow_batch_size(spark)
    return F.arrow_udf(process_batches, return_type)


def arrow_batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create a single-column Arrow UDF that applies ``func`` to one batch at a time."""
    return arrow_iterator_udf(spark, lambda batches: map(func, batches), return_type)


def map_batch_streams(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch, producing one output batch per input batch."""
    return map_batch_streams(df, lambda batches: map(func, batches), schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size so long texts do not exhaust worker memory, unless the session already sets it."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES_CONFIG_KEY)
