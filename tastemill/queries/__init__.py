"""Predefined queries, each a function of ``(spark, folder)`` over a folder of Parquet input tables.

The tables are declared in :mod:`tastemill.sources.tables`. Queries that write data use a new warehouse under
the shared checkpoint folder. Each ``*_sql`` module contains the equivalent DuckDB SQL, which the tests use as a
reference implementation.
"""
