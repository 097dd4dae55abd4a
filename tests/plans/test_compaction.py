import pytest

from tastemill.operators.constraints import CATALOG_TABLE, RATINGS_TABLE
from tastemill.plans.compaction import compact_ratings
from tastemill.plans.loads import load_drops, get_loaded_files, read_daily_ratings
from tastemill.plans.warehouse_setup import create_warehouse
from tastemill.sources.warehouse import Warehouse
from tastemill.streaming.ingest import ingest_rating_lines, rating_file_stream
from tests.drop_folder import DropFolder, may
from tests.support import collect_sorted, stopped_at


@pytest.fixture
def warehouse(warehouse, frame, drops):
    """Seed a warehouse with one rating (id 40), then load daily files with 1, 2, 0 and 3 accepted ratings."""
    catalog = frame([(1, "stored", "", "TV", 1, "", False)], CATALOG_TABLE.schema)
    create_warehouse(warehouse, catalog, frame([(40, 1, 1, 5)], RATINGS_TABLE.schema))
    for day, ratings in enumerate([[8], [6, 7], [-1], [1, 2, 3]], 1):
        drops.ratings(day, *((day, 1, rating) for rating in ratings))
    load_drops(warehouse, drops.path)
    return warehouse


def test_compaction_merges_small_files_and_preserves_rows(spark, warehouse):
    def collect_state(source: Warehouse) -> list:
        return [
            collect_sorted(source["ratings"].read()),
            collect_sorted(read_daily_ratings(source)),
            collect_sorted(get_loaded_files(source)),
        ]

    ratings = warehouse["ratings"]
    before = collect_state(warehouse)
    version = ratings.content_version()
    large_append = ratings.current()[-1]
    with stopped_at(lambda *_: True):
        compact_ratings(warehouse, rows_per_file=3)
    assert collect_state(warehouse) == before

    assert collect_sorted(compact_ratings(warehouse, rows_per_file=3)) == [
        ("2024-05", 2, 3)
    ]
    assert collect_state(Warehouse(spark, warehouse.location)) == before
    assert len(ratings.read(ratings.current()[-1:]).inputFiles()) == 1
    assert large_append in ratings.current()
    assert ratings.content_version() == version < ratings.version()
    assert collect_sorted(compact_ratings(warehouse, rows_per_file=3)) == []


def test_batch_and_streaming_loads_stay_idempotent_after_compaction(
    spark, warehouse, drops, tmp_path
):
    before = collect_sorted(read_daily_ratings(warehouse))
    assert collect_sorted(compact_ratings(warehouse)) == [("2024-05", 3, 6)]
    assert {
        result.outcome for result in load_drops(warehouse, drops.path).values()
    } == {"duplicate"}

    stream_folder = DropFolder(tmp_path / "pieces")
    stream_folder.rating_piece(2, (2, 2, 1, 7), (3, 9, 1, 9))
    ingest_rating_lines(warehouse, rating_file_stream(spark, stream_folder.path))
    assert collect_sorted(compact_ratings(warehouse)) == [("2024-05", 2, 7)]
    assert collect_sorted(read_daily_ratings(warehouse)) == [
        *before,
        (47, 9, 1, 9, may(2), 3, None),
    ]
