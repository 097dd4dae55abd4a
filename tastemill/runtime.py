"""Spark session setup, shared scratch storage for truncating lineage, and concurrent job execution."""

from __future__ import annotations

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, NamedTuple, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.sources.files import TemporaryFolder

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Micro-batches and folds reuse the same plans, and the default codegen cache is too small to hold them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()


class MaterializedResult(NamedTuple):
    """A DataFrame written to scratch storage. ``facts`` holds ``n_rows`` and other metrics observed on write."""

    rows: DataFrame
    facts: dict[str, Any]


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the settings that the jobs are tuned for. Any other session works too."""
    builder = SparkSession.builder.appName("tastemill").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def compute_task_count(
    spark: SparkSession, work: int, least_per_task: int, most_per_task: int
) -> int:
    """Use full parallelism where ``least_per_task`` allows, adding tasks so that none exceeds ``most_per_task``."""
    return max(
        1,
        min(get_parallelism(spark), work // least_per_task),
        -(-work // most_per_task),
    )


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    root = configured_dir or current_dir
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tastemill-")
    if not current_dir:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, kept until the enclosing :func:`scratch_scope` (or else the application) ends."""
    folder = TemporaryFolder(spark, get_checkpoint_root(spark))
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they do not accumulate in long jobs and streams.

    DataFrames backed by these folders must not be used afterwards.
    """
    scope_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(scope_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            folder.remove()


@contextmanager
def held(make: Callable[[], T]) -> Iterator[T]:
    """Yield the result of ``make``. On exit, delete only the scratch folders that ``make`` created."""
    outer_scope = _scoped_folders.get()
    with scratch_scope():
        result = make()
        token = _scoped_folders.set(outer_scope)
        try:
            yield result
        finally:
            _scoped_folders.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a write's shuffle files on completion instead of waiting for driver garbage collection.

    The setting is session-wide, so it is disabled again only when the last concurrent write finishes.
    """
    with _active_writes_lock:
        owns_setting = (
            spark in _active_writes
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, "false").lower() != "true"
        )
        if owns_setting:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")


def observe_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an Observation that holds ``n_rows`` and the given aggregates after a write."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return (
        rows.observe(observation, F.expr("count(1) AS n_rows"), *metric_exprs),
        observation,
    )


def write_measured(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **measures: Column
) -> dict[str, Any]:
    """Write new Parquet files and return ``n_rows`` and the given aggregates, computed in the same pass."""
    observed_df, observation = observe_metrics(rows, **measures)
    with freeing_shuffles(rows.sparkSession):
        observed_df.write.parquet(path, partitionBy=list(partition_by) or None)
    return observation.get


def materialize(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    The result survives executor loss, has no lineage, and has accurate size statistics that Spark can
    use to decide whether to broadcast it.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    with freeing_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(read_as or rows.schema).parquet(path)


def materialize_scoped(make: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``make``, then delete its intermediate scratch folders."""
    with held(make) as rows:
        return materialize(rows)


def store(rows: DataFrame, **measures: Column) -> MaterializedResult:
    """Like :func:`materialize`, but also compute ``n_rows`` and the given aggregates in the same pass."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    metrics = write_measured(rows, path, **measures)
    return MaterializedResult(
        rows.sparkSession.read.schema(rows.schema).parquet(path), metrics
    )


def collect_and_cleanup(rows: DataFrame) -> list[Row]:
    """Collect a small summary result to the driver and delete the shuffle files used to compute it."""
    with freeing_shuffles(rows.sparkSession):
        # A DataFrame captures the cleanup setting at creation, so create a new one here.
        return rows.select("*").collect()


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of settings or summary values via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def concurrently(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T], width: int = 4
) -> list[R]:
    """Run ``job`` on up to ``width`` items at a time, and return the results in input order."""
    with ThreadPoolExecutor(width) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, and return their results in order."""
    return concurrently(spark, lambda job: job(), jobs, max(1, len(jobs)))
