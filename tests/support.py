"""Shared test helpers."""

from __future__ import annotations

import csv
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tastemill.runtime import get_session
from tastemill.sources.tables import SCHEMAS, table_path
from tastemill.sources.warehouse import Table


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def local_session(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Get or create a local Spark session that retries failed tasks once, to mimic cluster retries."""
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "tables"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.log.level": "OFF",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
    }
    return SparkSession.getActiveSession() or get_session("local[4,2]", spark_conf)


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    db = duckdb.connect(config={"temp_directory": "", "memory_limit": "8GB"})
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        db.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(name)
    return db


def fetch_one(db: duckdb.DuckDBPyConnection, query: str):
    """Run a single-row query and return the row, or a scalar if it has only one column."""
    (row,) = db.sql(query).fetchall()
    return row[0] if len(row) == 1 else row


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def approx_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort the rows and wrap floats in ``pytest.approx`` to tolerate rounding error."""
    return [
        tuple(pytest.approx(v, abs=1e-8) if isinstance(v, float) else v for v in row)
        for row in sort_rows(rows)
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles to nine digits."""
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    pd.testing.assert_frame_equal(
        _normalize_for_comparison(actual),
        _normalize_for_comparison(expected),
        rtol=1e-9,
        atol=1e-12,
    )


def assert_no_rows(db: duckdb.DuckDBPyConnection, query: str) -> None:
    assert db.sql(f"FROM ({query}) LIMIT 5").fetchall() == []


def assert_same_rows(
    db: duckdb.DuckDBPyConnection, left_query: str, right_query: str
) -> None:
    assert_no_rows(db, f"({left_query}) EXCEPT ALL ({right_query})")
    assert_no_rows(db, f"({right_query}) EXCEPT ALL ({left_query})")


def write_csv(path: Path, header: Sequence[str], records: Iterable[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *records])
    return str(path)


@contextmanager
def stopped_at(is_last: Callable[[str, str | None], bool]) -> Iterator[None]:
    """Simulate a crash before the first commit matching ``is_last(table_name, label)`` and assert the block raises."""
    original_commit = Table._commit

    def crash_or_commit(table: Table, action, folder, schema, label, facts):
        if is_last(table.path.rpartition("/")[2], label):
            raise SimulatedCrash("stopped by the test")
        return original_commit(table, action, folder, schema, label, facts)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_commit", crash_or_commit)
        yield


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        f"list of {_normalize_type(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _normalize_for_comparison(table: pa.Table) -> pd.DataFrame:
    exact_columns = [
        f.name
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_list(f.type)
    ]
    pdf = table.sort_by([(name, "ascending") for name in exact_columns]).to_pandas(
        integer_object_nulls=True
    )
    # Convert to strings so the floating-point tolerance is not applied to large IDs.
    return pdf.assign(**{name: pdf[name].map(repr) for name in exact_columns})
