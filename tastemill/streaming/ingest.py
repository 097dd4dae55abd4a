"""Incrementally load file drops from a landing folder into the catalog and ratings tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.operators.ratings import validate_ratings
from tastemill.plans.loads import append_ratings, load_in_order
from tastemill.plans.seen_lines import LINE_ORDER, SeenLines
from tastemill.sources.drops import (
    ISO_DATE,
    RATINGS,
    SYNOPSES,
    Drop,
    Feed,
    read_part_files,
)
from tastemill.sources.warehouse import Warehouse
from tastemill.streaming.runner import file_stream, run_stream

FILES_PER_BATCH = 1000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_drops(
    warehouse: Warehouse,
    folder: str,
    feeds: Sequence[Feed] = (SYNOPSES, RATINGS),
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load complete drops in arrival order, breaking ties by file name.

    The stream is only used to discover drops. Each drop is then read in full, so a micro-batch boundary cannot
    split a snapshot (which would delete titles) or mix two snapshots. Snapshots superseded by a newer one are
    skipped. A part file that arrives after its drop was loaded is ingested as a supplement. A single-file drop must
    get its final name only once fully written, and a day's catalog must arrive before its last synopses file.
    """
    stems = "|".join(feed.stem for feed in feeds)
    drop_path_pattern = rf"\A(.*/(?:{stems})_{ISO_DATE}\.csv)(?:/[^/]+)?\z"

    def load_batch(batch_df: DataFrame, _: int) -> None:
        # Safe to collect: one row per drop, so only a few rows per day.
        arrivals = batch_df.groupBy("path").agg(F.expr("min(time) AS time")).collect()
        sorted_arrivals = sorted(
            arrivals, key=lambda row: (row.time, row.path.rpartition("/")[2])
        )
        load_in_order(
            warehouse,
            filter(None, (Drop.at(unquote(row.path)) for row in sorted_arrivals)),
        )

    files_df = file_stream(warehouse.spark, files_per_batch).load(
        folder, "binaryFile", _FILE_SCHEMA
    )
    drops_df = files_df.select(
        F.regexp_extract("_metadata.file_path", drop_path_pattern, 1).alias("path"),
        F.unix_millis("modificationTime").alias("time"),
    )
    return run_stream(
        drops_df.filter("path != ''"),
        load_batch,
        warehouse["catalog"],
        stems.replace("|", "-"),
        every,
    )


def rating_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each new ratings file, whether it is a full daily drop or a part file.

    Every file has its own header, so :func:`ingest_batch` parses the files per micro-batch, as a batch load would.
    """
    files_df = file_stream(spark, files_per_batch).load(
        folder, "binaryFile", _FILE_SCHEMA
    )
    paths_df = files_df.selectExpr("_metadata.file_path AS path")
    return paths_df.filter(RATINGS.date_in("path", part_files=True).isNotNull())


def ingest_batch(
    warehouse: Warehouse,
    table_name: str,
    batch_df: DataFrame,
    batch_id: int,
    commit: Callable[[DataFrame, str, Sequence[date]], object],
) -> None:
    """Read the files in one micro-batch and commit the lines not yet ingested into ``table_name``.

    ``commit`` receives the new lines, the commit label and the file dates. It is not called for a replayed batch.
    """
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    label = f"stream {query_id} batch {batch_id}"
    paths = [unquote(row.path) for row in batch_df.collect()]
    if paths and not warehouse[table_name].find(label):
        lines_df = read_part_files(batch_df.sparkSession, RATINGS, paths)
        dates = sorted(set(map(RATINGS.date_of_piece, paths)))
        seen_lines = SeenLines(warehouse, table_name)
        seen_lines.record(lines_df, dates, label)
        commit(seen_lines.unseen(lines_df, dates), label, dates)


def ingest_rating_lines(
    warehouse: Warehouse, files_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Validate streamed ratings files against the current catalog and append each valid line exactly once.

    Deduplication relies on the target table and its part-file ledger. Unlike a state store, these need no
    watermark, so lines and part files can arrive or be redelivered arbitrarily late and in any order.
    """

    def commit(lines_df: DataFrame, label: str, dates: Sequence[date]) -> None:
        append_ratings(
            warehouse,
            validate_ratings(lines_df, warehouse["catalog"].read()),
            LINE_ORDER,
            label,
            dates=dates,
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_batch(warehouse, "ratings", batch_df, batch_id, commit)

    return run_stream(files_df, append_batch, warehouse["ratings"], "files", every)
