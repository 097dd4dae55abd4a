"""Shared fixtures for tests that build their own small datasets."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import SparkSession

from tastemill.runtime import small_frame
from tastemill.sources.warehouse import Warehouse
from tests.drop_folder import DropFolder
from tests.support import local_session

# On tiny inputs, code generation and adaptive query execution (AQE) take far longer than the query itself. Disabling
# AQE also keeps rows spread over several partitions. The tests in tests/queries enable both, as production does.
SMALL_DATA_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.shuffle.partitions": "2",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", metavar="FOLDER", help="run the query tests on these input tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = local_session(tmp_path_factory)
    for name, value in SMALL_DATA_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def frame(spark: SparkSession):
    """Return a DataFrame factory, called as ``frame(rows, schema)``."""
    return partial(small_frame, spark)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def drops(tmp_path) -> DropFolder:
    """Return an empty landing folder with a space in its path."""
    return DropFolder(tmp_path / "bucket" / "new files")
