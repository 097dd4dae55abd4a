"""Tests for part files that arrive after their drop was loaded and titles that arrive after their ratings."""

import pytest

from tastemill.plans.compaction import compact_ratings
from tastemill.plans.loads import (
    load_drops,
    load_in_order,
    load_snapshot,
    get_loaded_files,
    read_daily_ratings,
)
from tastemill.plans.replay import replay_early_ratings
from tastemill.sources.drops import CATALOG, RATINGS, SYNOPSES, Drop
from tastemill.streaming.ingest import ingest_rating_lines, watch_drops
from tests.drop_folder import DropFolder, may
from tests.streaming.test_ingest import PART_FILES, assert_part_files_stored_once
from tests.support import collect_sorted, stopped_at, write_csv

LINE_COLUMNS = ("piece", "line_no", "user_id", "anime_id", "rating")


@pytest.mark.parametrize("load", [load_drops, watch_drops])
def test_late_or_extended_part_files_are_ingested_across_restart(
    warehouse, drops, load
):
    drops.named_piece(1, "part-10.csv", *PART_FILES["part-10.csv"][:2])
    load(warehouse, drops.path)
    for name, records in PART_FILES.items():
        drops.named_piece(1, name, *records)
    with stopped_at(lambda table, _: table == "ratings"):
        load(warehouse, drops.path)
    load(warehouse, drops.path)
    assert list(load_drops(warehouse, drops.path).values()) == [("duplicate", None)]
    assert_part_files_stored_once(warehouse)
    assert collect_sorted(get_loaded_files(warehouse), "n_accepted", "n_rejected") == [
        (1, 1),
        (4, 0),
    ]


def test_incremental_load_skips_already_processed_line_numbers(warehouse, drops):
    drops.rating_piece(1, (1, 7, 1, 8), (2, 7, 99, 8))
    load_drops(warehouse, drops.path)
    drops.rating_piece(1, (1, 7, 1, 8), (3, 7, None, 5))
    with stopped_at(lambda table, _: table == "ratings"):
        load_drops(warehouse, drops.path)
    drops.rating_piece(1, (4, 8, 2, 6))
    assert list(load_drops(warehouse, drops.path).values()) == [("applied", 1)]
    assert collect_sorted(read_daily_ratings(warehouse), "rating_id", "line_no") == [
        (41, 1),
        (42, 4),
    ]
    assert collect_sorted(warehouse["ratings_quarantine"].read(), "line_no") == [
        (2,),
        (3,),
    ]


def test_backlog_loads_both_drops_for_same_date(warehouse, drops, tmp_path):
    other_drops = DropFolder(tmp_path / "others")
    drops.named_piece(1, "a.csv", (7, 1, 8))
    other_drops.named_piece(1, "b.csv", (7, 2, 9))
    first_drop, second_drop = (
        Drop.at(f"{folder.path}/{RATINGS.file_name(may(1))}")
        for folder in (drops, other_drops)
    )
    assert (
        load_in_order(warehouse, [first_drop, second_drop] * 2)
        == [("applied", 1)] * 2 + [("duplicate", None)] * 2
    )


def test_late_snapshot_part_restores_soft_deleted_titles(warehouse, drops):
    def write_and_load_part(anime_id, name):
        for feed, record in (
            (CATALOG, (anime_id, name, "", "TV", 1)),
            (SYNOPSES, (anime_id, "", "text")),
        ):
            write_csv(
                drops.folder / feed.file_name(may(1)) / f"{anime_id}.csv",
                feed.headers,
                [record],
            )
        return load_drops(warehouse, drops.path)[SYNOPSES.file_name(may(1))]

    assert write_and_load_part(1, "") == ("applied", 1)
    assert write_and_load_part(2, "back") == ("applied", 2)
    assert collect_sorted(
        warehouse["catalog"].read().filter("NOT deleted"), "name"
    ) == [("back",), ("title 1",)]
    assert collect_sorted(warehouse["catalog_quarantine"].read(), "anime_id") == [(1,)]
    load_snapshot(warehouse, drops.snapshot(2, [1]))
    assert write_and_load_part(3, "overtaken") == ("stale", None)


def test_early_ratings_are_replayed_once_after_their_titles_arrive(
    warehouse, drops, lines
):
    assert replay_early_ratings(warehouse).count() == 0
    drops.named_piece(
        1, "a.csv", (7, 8, 5), (7, 9, 6), (None, 8, 5), (7, 8, -1), (7, None, 5)
    )
    drops.rating_piece(1, (1, 6, 8, 3))
    drops.rating_piece(1, (1, 6, 8, 3))
    ingest_rating_lines(warehouse, lines())
    assert replay_early_ratings(warehouse).count() == 0

    load_snapshot(warehouse, drops.snapshot(2, [8]))
    assert collect_sorted(
        replay_early_ratings(warehouse), "rating_id", *LINE_COLUMNS
    ) == [
        (41, None, 1, 6, 8, 3),
        (42, "a.csv", 1, 7, 8, 5),
    ]
    load_snapshot(warehouse, drops.snapshot(3, [9]))
    with stopped_at(lambda table, _: table == "ratings_replayed"):
        replay_early_ratings(warehouse)
    compact_ratings(warehouse)
    assert replay_early_ratings(warehouse).count() == 0
    assert collect_sorted(read_daily_ratings(warehouse), "rating_id", "rating") == [
        (41, 3),
        (42, 5),
        (43, 6),
    ]

    version = warehouse["ratings"].version()
    replay_early_ratings(warehouse)
    assert warehouse["ratings"].version() == version


def test_replayed_and_redelivered_records_are_deduplicated_in_either_order(
    warehouse, drops, lines
):
    drops.rating_piece(1, (1, 7, 8, 5), (2, 7, 8, 6))
    ingest_rating_lines(warehouse, lines())
    load_snapshot(warehouse, drops.snapshot(2, [8]))
    for redelivered_record in ((1, 7, 8, 5), (2, 7, 8, 6)):
        drops.rating_piece(1, redelivered_record)
        ingest_rating_lines(warehouse, lines())
        replay_early_ratings(warehouse)
    assert collect_sorted(read_daily_ratings(warehouse), "rating_id", "line_no") == [
        (41, 1),
        (42, 2),
    ]
