import pytest

from tastemill.operators.constraints import CATALOG_TABLE, RATINGS_TABLE
from tastemill.plans.warehouse_setup import create_warehouse
from tastemill.streaming.ingest import rating_file_stream


@pytest.fixture
def warehouse(warehouse, frame):
    """Seed the warehouse with a series (ID 1), a movie (2) and a soft-deleted series (3). User 1 rates ID 1 a 4."""
    titles = [(1, "TV", False), (2, "Movie", False), (3, "TV", True)]
    catalog_rows = [
        (anime_id, f"title {anime_id}", "", title_type, 1, "", deleted)
        for anime_id, title_type, deleted in titles
    ]
    ratings_df = frame([(40, 1, 1, 4)], RATINGS_TABLE.schema)
    return create_warehouse(
        warehouse, frame(catalog_rows, CATALOG_TABLE.schema), ratings_df
    )


@pytest.fixture
def lines(spark, drops):
    """Return a factory for a stream of the delivered rating part files, with one file per micro-batch."""
    return lambda: rating_file_stream(spark, drops.path, files_per_batch=1)
