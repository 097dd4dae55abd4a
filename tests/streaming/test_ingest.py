from itertools import permutations

import pytest

from tastemill.plans.loads import load_drops, load_snapshot, read_daily_ratings
from tastemill.plans.seen_lines import SeenLines
from tastemill.sources.drops import RATINGS, read_part_files
from tastemill.streaming.ingest import (
    ingest_rating_lines,
    rating_file_stream,
    watch_drops,
)
from tests.drop_folder import DropFolder, may
from tests.support import collect_sorted, stopped_at


@pytest.mark.parametrize("files_per_batch", [None, 3])
def test_drops_are_loaded_in_arrival_order_across_restart(
    warehouse, drops, files_per_batch
):
    drops.snapshot(1, [1, 4])
    drops.snapshot(3, [4, 5])
    drops.snapshot(2, [6])
    drops.ratings(2, (7, 5, 8), (7, 6, 8))
    with stopped_at(lambda table, label: table == "catalog" and str(may(3)) in label):
        watch_drops(warehouse, drops.path, files_per_batch=files_per_batch)
    watch_drops(warehouse, drops.path, files_per_batch=files_per_batch)
    assert collect_sorted(
        warehouse["catalog"].read(), "anime_id", "name", "deleted"
    ) == [
        (1, "day 1", True),
        (2, "title 2", True),
        (3, "title 3", True),
        (4, "day 3", False),
        (5, "day 3", False),
    ]
    assert collect_sorted(warehouse["ratings"].read()) == [(40, 1, 1, 4), (41, 7, 5, 8)]


def test_running_stream_ingests_new_files(warehouse, drops):
    query = watch_drops(warehouse, drops.path, every="200 milliseconds")
    try:
        drops.ratings(1, (7, 1, 8))
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse["ratings"].read().count() == 2


def test_late_and_duplicate_records_are_appended_exactly_once(warehouse, drops, lines):
    drops.rating_piece(2, (1, 7, 1, 8), (1, 7, 1, 8), (2, 7, 1, 8), (3, 7, 9, 8))
    with stopped_at(lambda table, _: table == "ratings"):
        ingest_rating_lines(warehouse, lines())
    ingest_rating_lines(warehouse, lines())

    load_snapshot(warehouse, drops.snapshot(3, [9]))
    drops.rating_piece(1, (1, 8, 9, 6))
    drops.rating_piece(2, (2, 7, 1, 8))
    ingest_rating_lines(warehouse, lines())
    appended_rows = [
        (41, 7, 1, 8, may(2), 1, None),
        (42, 7, 1, 8, may(2), 2, None),
        (43, 8, 9, 6, may(1), 1, None),
    ]
    assert collect_sorted(read_daily_ratings(warehouse)) == appended_rows
    assert collect_sorted(
        warehouse["ratings_quarantine"].read(), "line_no", "reason"
    ) == [(3, "unknown_title")]

    load_drops(warehouse, drops.path)
    assert collect_sorted(read_daily_ratings(warehouse)) == [
        *appended_rows,
        (44, 7, 9, 8, may(2), 3, None),
    ]


@pytest.mark.parametrize("streamed", [False, True], ids=["batch", "stream"])
def test_batch_and_streaming_load_and_quarantine_same_rows(
    warehouse, drops, lines, streamed
):
    content_by_name = {
        "ratings_2024-05-01.csv": "user_id,anime_id,rating\n7,1,8.0\n7,2,7,5\n7,2,ten\n",
        "ratings_2024-05-02.csv": 'rating,note,anime_id,user_id\r\n6,"a,b",2,8\r\n5,,1,8,\r\n',
        "ratings_2024-05-03.csv/piece 1+.csv": "user_id,anime_id,rating\n9,1,1\n9,1,2\n",
        "ratings_2024-05-03.csv/piece 2+.csv": "user_id,anime_id,rating\n9,1,3\n",
    }
    for name, content in content_by_name.items():
        (drops.folder / name).parent.mkdir(exist_ok=True)
        (drops.folder / name).write_bytes(content.encode())
    if streamed:
        ingest_rating_lines(warehouse, lines())
    else:
        load_drops(warehouse, drops.path)
    assert collect_sorted(
        read_daily_ratings(warehouse),
        "file_date",
        "line_no",
        "user_id",
        "anime_id",
        "rating",
    ) == [
        (may(1), 1, 7, 1, 8),
        (may(2), 1, 8, 2, 6),
        (may(3), 1, 9, 1, 1),
        (may(3), 1, 9, 1, 3),
        (may(3), 2, 9, 1, 2),
    ]
    assert collect_sorted(
        warehouse["ratings_quarantine"].read(), "file_date", "line_no", "reason"
    ) == [
        (may(1), 2, "extra_fields"),
        (may(1), 3, "unrated"),
        (may(2), 2, "extra_fields"),
    ]


PART_FILES = {
    "part-9.csv": [(7, 1, 8)] * 2,
    "part-10.csv": [(7, 1, 8), (7, 99, 5), (8, 2, 6)],
    "5% +.csv": [(9, 1, 1)],
}
PART_FILE_ROWS = sorted(
    (name, line_no, *record)
    for name, records in PART_FILES.items()
    for line_no, record in enumerate(records, 1)
)


def assert_part_files_stored_once(warehouse) -> None:
    columns = ("piece", "line_no", "user_id", "anime_id", "rating")
    assert collect_sorted(read_daily_ratings(warehouse), *columns) == [
        row for row in PART_FILE_ROWS if row[3] != 99
    ]
    assert collect_sorted(warehouse["ratings_quarantine"].read(), *columns) == [
        row for row in PART_FILE_ROWS if row[3] == 99
    ]
    assert collect_sorted(warehouse["ratings"].read(), "rating_id") == [
        (i,) for i in range(40, 46)
    ]
    assert collect_sorted(SeenLines(warehouse, "ratings").pieces()) == sorted(
        (may(1), name, len(PART_FILES[name])) for name in PART_FILES
    )


@pytest.mark.parametrize("order", list(permutations(PART_FILES)), ids=range(6))
def test_part_files_without_line_numbers_load_in_any_order_across_restart(
    warehouse, drops, lines, order
):
    drops.named_piece(1, order[0], *PART_FILES[order[0]])
    ingest_rating_lines(warehouse, lines())
    for name in order[1:]:
        drops.named_piece(1, name, *PART_FILES[name])
    with stopped_at(lambda table, _: table == "ratings"):
        ingest_rating_lines(warehouse, lines())
    ingest_rating_lines(warehouse, lines())
    assert_part_files_stored_once(warehouse)


def test_redelivered_or_extended_part_files_append_only_new_records(
    spark, warehouse, drops, lines, tmp_path
):
    drops.named_piece(1, "part-10.csv", *PART_FILES["part-10.csv"][:2])
    ingest_rating_lines(warehouse, lines())
    batch_drops = DropFolder(tmp_path / "by batch")
    redelivered_drops = DropFolder(drops.folder / "resent")
    for name, records in PART_FILES.items():
        batch_drops.named_piece(1, name, *records)
        redelivered_drops.named_piece(1, name, *records)
    load_drops(warehouse, batch_drops.path)
    ingest_rating_lines(warehouse, rating_file_stream(spark, drops.path))
    assert_part_files_stored_once(warehouse)


def test_new_part_file_is_deduplicated_without_scanning_stored_ratings(
    spark, warehouse, drops, lines
):
    drops.named_piece(1, "part-9.csv", (7, 1, 8))
    drops.rating_piece(1, (1, 7, 1, 9))
    ingest_rating_lines(warehouse, lines())
    part_df = read_part_files(
        spark, RATINGS, [drops.named_piece(1, "part-10.csv", (7, 1, 10))]
    )
    new_records_df = SeenLines(warehouse, "ratings").unseen(part_df, [may(1)])
    assert collect_sorted(new_records_df, "piece", "line_no", "rating") == [
        ("part-10.csv", 1, 10)
    ]
    assert not [path for path in new_records_df.inputFiles() if "/ratings/" in path]
    assert collect_sorted(read_daily_ratings(warehouse), "rating") == [(8,), (9,)]
