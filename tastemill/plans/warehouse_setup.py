"""Create the warehouse's catalog and ratings tables."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.operators.constraints import (
    CATALOG_TABLE,
    RATINGS_TABLE,
    ColumnSpec,
    TableSpec,
)
from tastemill.runtime import run_concurrently
from tastemill.sources.files import HadoopFileSystem
from tastemill.sources.warehouse import Warehouse, StagedFiles


def create_warehouse(
    warehouse: Warehouse,
    catalog: DataFrame | str | None = None,
    ratings: DataFrame | str | None = None,
) -> Warehouse:
    """Drop all tables, create ``catalog`` and ``ratings``, and load any initial data.

    A DataFrame is written to the warehouse. A path to Parquet files with the declared schema is registered in
    place to avoid copying a large history, so those files must not change afterwards. The rows are not validated
    in either case; use :func:`tastemill.operators.feed_reports.warehouse_audit` to check them.

    Ledgers, reports and models are also dropped, since they describe the previous tables.
    """
    spark = warehouse.spark
    for name in warehouse.table_names():
        warehouse[name].drop()

    def create_table(spec: TableSpec, source: DataFrame | str | None) -> None:
        table = warehouse[spec.name]
        table.create(spec.schema, definition=asdict(spec))
        if isinstance(source, str):
            table.append(
                StagedFiles(
                    HadoopFileSystem(spark, source).absolute(source),
                    StructType.fromDDL(spec.schema),
                ),
                "initial rows",
            )
        elif source is not None:
            cast_exprs = (
                f"CAST({column.name} AS {column.data_type}) AS {column.name}"
                for column in spec.columns
            )
            table.append(source.selectExpr(*cast_exprs), "initial rows")

    run_concurrently(
        spark,
        lambda: create_table(CATALOG_TABLE, catalog),
        lambda: create_table(RATINGS_TABLE, ratings),
    )
    return warehouse


def describe_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Return one row per column of an existing table, with its stored definition and non-null count."""
    table = warehouse[name]
    df = table.read()
    dtypes = dict(df.dtypes)
    summary_exprs = (
        f"""named_struct(
            'table_name', '{name}', 'column_name', '{column.name}', 'ordinal', {ordinal},
            'data_type', '{dtypes[column.name]}', 'required', {column.required},
            'max_length', int({column.max_length or "NULL"}), 'n_values', count({column.name}))"""
        for ordinal, column in enumerate(
            map(ColumnSpec._make, table.fact("definition")["columns"]), 1
        )
    )
    return df.agg(F.array(*map(F.expr, summary_exprs)).alias("columns")).select(
        F.inline("columns")
    )
