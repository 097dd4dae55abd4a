"""Run streaming queries with checkpoints stored alongside their target tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tastemill.runtime import scratch_scope
from tastemill.sources.warehouse import Table

# By default Spark ignores files over a week older than the newest one, but late files must still be processed.
UNLIMITED_FILE_AGE = "36500d"


def file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, regardless of their age."""
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def run_stream(
    source_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: Table,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch``, which must be idempotent, on each micro-batch.

    With a trigger ``interval`` such as ``"1 minute"``, return the running query. Otherwise, process the available
    data and stop. In both cases the query resumes from its checkpoint, unless the table was recreated.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    checkpoint_path = f"{table.path}/progress/{name}-{table.history()[0].number}"
    writer = source_df.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", checkpoint_path
    )
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
