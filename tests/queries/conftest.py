"""Fixtures for end-to-end query tests. The queries used by the selected tests run concurrently, once each."""

from __future__ import annotations

import duckdb
import pytest

from tests.queries.running import QueryResults, input_tables


@pytest.fixture(scope="package")
def results(request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory):
    with QueryResults(
        request, tmp_path_factory, input_tables(request, tmp_path_factory), __package__
    ) as query_results:
        yield query_results


@pytest.fixture
def db(results: QueryResults, query) -> duckdb.DuckDBPyConnection:
    return results.database(query)
