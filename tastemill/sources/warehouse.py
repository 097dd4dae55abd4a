"""A warehouse of Parquet tables with atomic commits.

Parquet files are immutable, so Spark writes every change to a new folder, which becomes visible only once a
single-line commit file references it::

    <warehouse>/<table>/data/<id>/part-*.parquet
    <warehouse>/<table>/commits/00000001.json

An interrupted job leaves an uncommitted folder that readers never see. Each commit also stores a label and
metadata (``facts``), which loads use to track their progress. This module never deletes data; see
:meth:`Table.unused_folders`. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from threading import RLock
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill.runtime import (
    concurrently,
    create_scratch_folder,
    small_frame,
    write_measured,
)
from tastemill.sources.files import HadoopFileSystem

_DATA = "data/"
# With at least this many unread commit files, a single Spark job is faster than sequential requests.
MIN_COMMITS_FOR_SPARK_JOB = 64


class StagedFiles(NamedTuple):
    """Existing Parquet files that can be committed to a table without being copied."""

    path: str
    schema: StructType


@dataclass(frozen=True)
class Commit:
    """A single change to a table. ``action`` is replace, append or drop."""

    number: int
    action: str
    folder: str | None
    schema: dict | None
    label: str | None
    facts: dict[str, Any]

    @property
    def key(self) -> str | int:
        """The identifier a later commit uses to supersede this one."""
        return self.label or self.number


@dataclass
class _TableState:
    """Table state accumulated since it was last dropped, cached so that lookups need not replay the commit log."""

    history: list[Commit] = field(default_factory=list)
    content: dict[str | int, Commit] = field(default_factory=dict)
    labelled: dict[str | None, Commit] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    def add(self, commit: Commit) -> None:
        if commit.action == "replace":
            self.content.clear()
        for key in commit.facts.get("merges", ()):
            del self.content[key]
        self.history.append(commit)
        self.content[commit.key] = self.labelled[commit.label] = commit
        self.facts |= {
            name: value for name, value in commit.facts.items() if value is not None
        }


class Table:
    """A versioned table consisting of its latest ``replace`` commit and every subsequent ``append``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark, path)
        self._commits: list[Commit] = []
        self._state = _TableState()
        self._lock = RLock()

    def history(self) -> list[Commit]:
        """Return all commits since the table was last dropped, oldest first."""
        with self._lock:
            return list(self._caught_up().history)

    def current(self) -> list[Commit]:
        """Return the commits that make up the current version."""
        with self._lock:
            return list(self._caught_up().content.values())

    def exists(self) -> bool:
        return bool(self._caught_up().history)

    def version(self) -> int:
        """Return the latest commit number."""
        self._require()
        return self._commits[-1].number

    def content_version(self) -> int:
        """Return the number of the latest commit that may have changed the data, skipping :meth:`merge` commits."""
        self._require()
        return next(
            commit.number
            for commit in reversed(self._commits)
            if "merges" not in commit.facts
        )

    def commit(self, version: int) -> Commit:
        """Return the commit with this number. Pass it to :meth:`read` to read an earlier version."""
        self._caught_up()
        return self._commits[version - 1]

    def find(self, label: str) -> Commit | None:
        """Return the latest commit with this label, if any."""
        return self._caught_up().labelled.get(label)

    def fact(self, name: str, default: Any = None) -> Any:
        """Return the latest non-null value committed for a metadata key."""
        return self._caught_up().facts.get(name, default)

    def read(
        self, commits: Sequence[Commit] | None = None, extra_columns: str | None = None
    ) -> DataFrame:
        """Read the current version, or only the given commits. Later commits do not affect the result.

        ``extra_columns`` declares bookkeeping columns that only some commits wrote; they are null elsewhere.
        """
        self._require()
        selected_commits = self.current() if commits is None else commits
        schema_commit = (
            selected_commits[0]
            if selected_commits and selected_commits[0].action == "replace"
            else self.current()[0]
        )
        schema = StructType.fromJson(schema_commit.schema)
        if extra_columns:
            extra_fields = [
                field
                for field in StructType.fromDDL(extra_columns)
                if field.name not in schema.names
            ]
            schema = StructType(schema.fields + extra_fields)
        folders = [
            self.locate(commit.folder) for commit in selected_commits if commit.folder
        ]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else small_frame(self.spark, [], schema)
        )

    def create(self, schema: str, **metadata: Any) -> Commit:
        """Create an empty table, dropping any existing one."""
        self.drop()
        return self._commit("replace", None, StructType.fromDDL(schema), None, metadata)

    def create_if_absent(self, schema: str, **metadata: Any) -> Table:
        if not self.exists():
            self.create(schema, **metadata)
        return self

    def drop(self) -> None:
        """Drop the table without deleting its files."""
        if self.exists():
            self._commit("drop", None, None, None, {})

    def replace(
        self, rows: DataFrame | StagedFiles, label: str | None = None, **metadata: Any
    ) -> Commit:
        """Overwrite the table with ``rows``. Metadata given as an aggregate ``Column`` is computed during the write."""
        return self._publish("replace", rows, label, metadata)

    def append(
        self, rows: DataFrame | StagedFiles, label: str | None = None, **metadata: Any
    ) -> Commit:
        """Append ``rows``, superseding any earlier append with the same label so that retries are idempotent."""
        return self._publish("append", rows, label, metadata)

    def merge(
        self, appends: Sequence[Commit], rows: DataFrame, **metadata: Any
    ) -> Commit:
        """Compact ``appends`` into one commit of their combined ``rows``. Their labels must not be appended again."""
        return self.append(rows, merges=[append.key for append in appends], **metadata)

    def note(self, label: str | None, **metadata: Any) -> Commit:
        """Record a metadata-only commit, equivalent to an :meth:`append` with no rows."""
        return self._commit("append", None, None, label, {"n_rows": 0, **metadata})

    def write_parts(
        self,
        rows: DataFrame,
        by: str,
        write: Callable[..., dict[str, Any]] = write_measured,
        **measures: Column,
    ) -> tuple[dict[str, StagedFiles], dict[str, Any]]:
        """Stage rows for multiple commits in one pass, partitioned on ``by``.

        Return the staged files, keyed by partition value as a string, and the write metrics.
        """
        folder = self._new_folder()
        schema = rows.drop(by).schema
        metrics = write(rows, folder, [by], **measures)
        partitions = {
            name.partition("=")[2]: StagedFiles(f"{folder}/{name}", schema)
            for name in self._files.names(folder)
        }
        return partitions, metrics

    def locate(self, folder: str) -> str:
        """Resolve a commit's folder to its full path."""
        return f"{self.path}/{folder}" if folder.startswith(_DATA) else folder

    def unused_folders(self) -> list[str]:
        """List folders left by superseded versions and aborted writes, for a retention job to delete while no job runs."""
        referenced = {
            self.locate(commit.folder) for commit in self.current() if commit.folder
        }
        unreferenced = []
        for name in self._files.names(f"{self.path}/{_DATA}"):
            folder = f"{self.path}/{_DATA}{name}"
            partitions = [
                f"{folder}/{entry}"
                for entry in self._files.names(folder)
                if "=" in entry
            ]
            unreferenced += [
                path for path in partitions or [folder] if path not in referenced
            ]
        return unreferenced

    def _require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")

    def _new_folder(self) -> str:
        return f"{self.path}/{_DATA}{uuid.uuid4().hex}"

    def _publish(
        self,
        action: str,
        rows: DataFrame | StagedFiles,
        label: str | None,
        metadata: dict,
    ) -> Commit:
        staged = rows
        if not isinstance(rows, StagedFiles):
            staged = StagedFiles(self._new_folder(), rows.schema)
            measures = {
                name: value
                for name, value in metadata.items()
                if isinstance(value, Column)
            }
            metadata = metadata | write_measured(rows, staged.path, **measures)
        # Store the table's own folders as relative paths so that the warehouse can be moved.
        is_managed = staged.path.startswith(f"{self.path}/{_DATA}")
        folder = (
            staged.path.removeprefix(f"{self.path}/") if is_managed else staged.path
        )
        return self._commit(action, folder, staged.schema, label, metadata)

    def _commit(
        self,
        action: str,
        folder: str | None,
        schema: StructType | None,
        label: str | None,
        metadata: dict,
    ) -> Commit:
        with self._lock:
            self._caught_up()
            commit = Commit(
                len(self._commits) + 1,
                action,
                folder,
                schema and schema.jsonValue(),
                label,
                metadata,
            )
            commit_json = json.dumps(asdict(commit), default=str)
            self._files.publish_line(self._commit_path(commit.number), commit_json)
            self._take_in(Commit(**json.loads(commit_json)))
            return self._commits[-1]

    def _caught_up(self) -> _TableState:
        """Apply any commits written since the last refresh and return the updated state."""
        with self._lock:
            prefetched: dict[int, Commit] = {}
            while (
                version := len(self._commits) + 1
            ) in prefetched or self._files.exists(self._commit_path(version)):
                if version not in prefetched:
                    prefetched = self._commits_from(version)
                self._take_in(prefetched[version])
            return self._state

    def _commits_from(self, version: int) -> dict[int, Commit]:
        """Read this commit, plus all later ones if the backlog is large, keyed by commit number."""
        if self._files.exists(self._commit_path(version + MIN_COMMITS_FOR_SPARK_JOB)):
            log_df = self.spark.read.text(f"{self.path}/commits")
            lines = [
                row.value
                for row in log_df.filter(
                    f"int(get_json_object(value, '$.number')) >= {version}"
                ).collect()
            ]
        else:
            lines = [self._files.first_line(self._commit_path(version))]
        return {fields["number"]: Commit(**fields) for fields in map(json.loads, lines)}

    def _take_in(self, commit: Commit) -> None:
        if commit.action == "drop":
            self._state = _TableState()
        else:
            self._state.add(commit)
        self._commits.append(commit)

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:08d}.json"


class Warehouse:
    """A collection of tables under one location, accessed by name: ``warehouse["ratings"]``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in a scratch folder."""
        return cls(spark, create_scratch_folder(spark))

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            self._tables.setdefault(name, Table(self.spark, f"{self.location}/{name}"))
        return self._tables[name]

    def table_names(self) -> list[str]:
        return [
            name
            for name in HadoopFileSystem(self.spark, self.location).names(self.location)
            if self[name].exists()
        ]

    def publish(self, name: str, rows: DataFrame, **metadata: Any) -> DataFrame:
        """Overwrite a table and return the committed rows."""
        table = self[name]
        return table.read([table.replace(rows, **metadata)])

    def publish_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite several independent tables concurrently."""
        return concurrently(
            self.spark, lambda name: self.publish(name, tables[name]), tables
        )

    def sql(self, select: str) -> DataFrame:
        """Run a SELECT with every warehouse table registered as a temporary view under its name."""
        return select_from(
            self.spark,
            select,
            **{name: self[name].read() for name in self.table_names()},
        )


def select_from(spark: SparkSession, select: str, **tables: DataFrame) -> DataFrame:
    """Run a SELECT over DataFrames, which remain registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(select)
