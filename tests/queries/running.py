"""Query runner and shared assertions for end-to-end query tests."""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

from tastemill.queries.profiling_sql import ACTIVE_RATINGS
from tastemill.sources.warehouse import Warehouse
from tests.queries.odd_tables import write_edge_case_tables
from tests.support import assert_no_rows, connect, data_folder, local_session

MAX_CONCURRENT_QUERIES = 7


def of(*queries: Callable) -> pytest.MarkDecorator:
    """Parametrize a test over the given queries."""
    return pytest.mark.parametrize(
        "query", queries, ids=[query.__name__ for query in queries]
    )


def input_tables(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the ``--tables`` folder, defaulting to a copy of the smallest tables with edge-case rows added."""
    tables_dir = request.config.getoption("tables", None)
    return tables_dir or write_edge_case_tables(
        data_folder("sf0.001"), tmp_path_factory.mktemp("tables")
    )


class QueryResults(ThreadPoolExecutor):
    """Concurrently runs the queries used by the selected tests in ``package``, in a session with production settings."""

    def __init__(
        self,
        request: pytest.FixtureRequest,
        tmp_path_factory: pytest.TempPathFactory,
        folder: str,
        package: str,
    ):
        super().__init__(MAX_CONCURRENT_QUERIES)
        self.spark = local_session(tmp_path_factory).newSession()
        self.folder = folder
        self._started: dict[Callable, Future] = {}
        self._warehouses: dict[Callable, Warehouse] = {}
        self._running = threading.local()
        create_temporary = Warehouse.temporary

        def create_tracked_warehouse(spark) -> Warehouse:
            warehouse = self._warehouses[getattr(self._running, "query", None)] = (
                create_temporary(spark)
            )
            return warehouse

        patch = pytest.MonkeyPatch()
        patch.setattr(Warehouse, "temporary", create_tracked_warehouse)
        request.addfinalizer(patch.undo)
        for test in request.session.items:
            if test.module.__package__ == package and "query" in test.fixturenames:
                self._start(test.callspec.params["query"])

    def __getitem__(self, query: Callable) -> pa.Table:
        return self._start(query).result()

    def database(self, query: Callable) -> duckdb.DuckDBPyConnection:
        """Return a DuckDB connection with the input tables, the ``active`` ratings view and the query's ``result``."""
        db = connect(self.folder)
        db.sql(ACTIVE_RATINGS).create_view("active")
        return db.register("result", self[query])

    def published(self, query: Callable, table_name: str) -> pa.Table:
        """Return a table that the query wrote to its temporary warehouse."""
        self._start(query).result()
        return self._warehouses[query][table_name].read().toArrow()

    def _run(self, query: Callable) -> pa.Table:
        self._running.query = query
        return query(self.spark, self.folder).toArrow()

    def _start(self, query: Callable) -> Future:
        if query not in self._started:
            self._started[query] = self.submit(self._run, query)
        return self._started[query]


def assert_ranked(
    db: duckdb.DuckDBPyConnection,
    partition_by: str,
    order_by: str = "place",
    table: str = "result",
) -> None:
    """Assert that ``place`` is the 1-based row number within each partition, in the given order."""
    assert_no_rows(
        db,
        f"FROM {table} QUALIFY place != row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})",
    )


def assert_recommends_unseen_titles(
    db: duckdb.DuckDBPyConnection,
    group_by: str,
    catalog: str = "stored_catalog",
    ratings: str = "stored_ratings",
) -> None:
    """Assert that each list has only distinct, non-deleted titles its user has not rated, named as in the catalog."""
    assert_no_rows(
        db,
        f"SELECT anime_id, anime_name FROM result EXCEPT SELECT anime_id, name FROM {catalog}",
    )
    assert_no_rows(db, f"FROM result JOIN {catalog} USING (anime_id) WHERE deleted")
    assert_no_rows(db, f"FROM result SEMI JOIN {ratings} USING (user_id, anime_id)")
    assert_no_rows(
        db, f"SELECT {group_by}, anime_id FROM result GROUP BY ALL HAVING count(*) > 1"
    )
