import pytest

from tastemill.operators.constraints import CATALOG_TABLE, RATINGS_TABLE
from tastemill.plans import loads, staging
from tastemill.plans.backfill import backfill_ratings, read_backfilled_ratings
from tastemill.plans.warehouse_setup import create_warehouse
from tastemill.sources.drops import (
    CATALOG,
    SYNOPSES,
    Drop,
    MissingDropError,
    InvalidDropError,
)
from tastemill.sources.tables import SCHEMAS
from tastemill.sources.warehouse import Warehouse
from tests.drop_folder import may
from tests.support import collect_sorted, stopped_at, write_csv


@pytest.fixture
def warehouse(warehouse, frame):
    """Seed a warehouse with title 1 and one rating (id 40)."""
    catalog = frame([(1, "stored", "", "TV", 1, "", False)], CATALOG_TABLE.schema)
    return create_warehouse(
        warehouse, catalog, frame([(40, 1, 1, 5)], RATINGS_TABLE.schema)
    )


def deliver_three_days(drops) -> list[str]:
    """Write three days of drop files and return their paths.

    Title 1 is soft-deleted and restored, 2 stays deleted, 3 is rated a day before it is added, and 4 is rejected.
    """
    return [
        drops.snapshot(1, [2], nameless=[4]),
        drops.ratings(
            1, (7, 2, 8), (7, 2, 8), (7, 3, 9), (7, 1, 11), (None, 2, 5), (7, 2, -1)
        ),
        drops.snapshot(2, [1, 3], nameless=[2]),
        drops.ratings(2, (8, 3, 6), (8, 4, 6)),
        drops.snapshot(3, [1], nameless=[3]),
    ]


def test_record_with_extra_fields_is_quarantined_without_changing_title(
    warehouse, drops
):
    path = drops.snapshot(1, [])
    titles = [
        (1, "Foo", " Bar", "Drama", "", 12),
        (2, "cut", "", "TV", 1),
        (3, "fine", "", "TV", 1),
    ]
    write_csv(drops.folder / CATALOG.file_name(may(1)), CATALOG.headers, titles)
    write_csv(
        drops.folder / SYNOPSES.file_name(may(1)),
        SYNOPSES.headers,
        [(2, "", "one", " two")],
    )
    loads.load_snapshot(warehouse, path)
    stored = collect_sorted(warehouse["catalog"].read(), "anime_id", "name", "deleted")
    assert stored == [(1, "stored", False), (3, "fine", False)]
    quarantined = collect_sorted(
        warehouse["catalog_quarantine"].read(), "anime_id", "reason"
    )
    assert quarantined == [(1, "extra_fields"), (2, "extra_fields")]


def test_mixed_line_endings_and_quoted_newlines_cause_no_data_loss(warehouse, drops):
    drops.snapshot(1, [1, 2, 3, 4])
    header = ",".join(CATALOG.headers)
    bodies = {
        "anime_2024-05-02.csv": f"{header}\r\n1,a,,TV,1\r\n2,b,,TV,1\n3,c,,TV,1\n4,d,,TV,1\n",
        "anime_with_synopsis_2024-05-02.csv": "MAL_ID,Genres,sypnopsis\r\n",
        "ratings_2024-05-02.csv": 'note,user_id,anime_id,rating\n"two\r\nlines",7,4,8\r\n,7,3,9\n',
    }
    for name, body in bodies.items():
        (drops.folder / name).write_bytes(body.encode())
    loads.load_drops(warehouse, drops.path)
    titles = [
        (anime_id, name, "TV", 1, False) for anime_id, name in enumerate("abcd", 1)
    ]
    assert (
        collect_sorted(warehouse["catalog"].read().drop("genre", "synopsis")) == titles
    )
    assert collect_sorted(warehouse["ratings"].read()) == [
        (40, 1, 1, 5),
        (41, 7, 4, 8),
        (42, 7, 3, 9),
    ]
    assert warehouse.table_names() == ["catalog", "ratings"]


def assert_three_days_loaded(warehouse) -> None:
    assert collect_sorted(warehouse["catalog"].read()) == [
        (1, "day 3", "", "TV", 1, "a,\nb", False),
        (2, "day 1", "", "TV", 1, "a,\nb", True),
        (3, "day 2", "", "TV", 1, "a,\nb", False),
    ]
    ratings = [
        (40, 1, 1, 5),
        (41, 7, 2, 8),
        (42, 7, 2, 8),
        (43, 7, 1, 11),
        (44, 8, 3, 6),
    ]
    assert collect_sorted(warehouse["ratings"].read()) == ratings
    assert collect_sorted(
        warehouse["catalog_quarantine"].read(), "file_date", "anime_id", "reason"
    ) == [
        (may(1), 4, "null_name"),
        (may(2), 2, "null_name"),
        (may(3), 3, "null_name"),
    ]
    assert collect_sorted(
        warehouse["ratings_quarantine"].read(), "file_date", "line_no", "reason"
    ) == [
        (may(1), 3, "unknown_title"),
        (may(1), 5, "no_user"),
        (may(1), 6, "unrated"),
        (may(2), 2, "unknown_title"),
    ]


def test_folder_load_is_date_ordered_and_idempotent(warehouse, drops):
    deliver_three_days(drops)
    assert list(loads.load_drops(warehouse, drops.path).values()) == [
        ("applied", n) for n in (1, 3, 3, 1, 2)
    ]
    assert set(loads.load_drops(warehouse, drops.path).values()) == {
        ("duplicate", None)
    }
    assert_three_days_loaded(warehouse)
    assert collect_sorted(
        loads.get_loaded_files(warehouse).filter("table_name = 'ratings'"),
        "n_accepted",
        "n_rejected",
    ) == [
        (1, 1),
        (3, 3),
    ]


def test_loading_files_individually_matches_folder_load(warehouse, drops):
    for path in deliver_three_days(drops):
        (loads.load_snapshot if Drop.at(path).is_snapshot else loads.load_ratings)(
            warehouse, path
        )
    assert_three_days_loaded(warehouse)


@pytest.mark.parametrize(("table", "day"), [("ratings", 1), ("catalog", 2)])
def test_load_resumes_after_interruption(spark, warehouse, drops, table, day):
    deliver_three_days(drops)
    with stopped_at(lambda name, label: name == table and str(may(day)) in label):
        loads.load_drops(warehouse, drops.path)
    after_first_day = collect_sorted(
        warehouse["catalog"].read(), "anime_id", "name", "deleted"
    )
    assert after_first_day == [(1, "stored", True), (2, "day 1", False)]
    restarted = Warehouse(spark, warehouse.location)
    loads.load_drops(restarted, drops.path)
    assert_three_days_loaded(restarted)


def test_merge_shuffles_snapshot_but_not_bucketed_catalog(
    spark, warehouse, drops, capsys
):
    loads.load_snapshot(warehouse, drops.snapshot(1, range(50)))
    session = spark.newSession()
    catalog = Warehouse(session, warehouse.location)["catalog"]
    snapshots = staging.ValidatedSnapshots.read(
        session, [Drop.at(drops.snapshot(2, range(25, 75)))]
    )
    versions, buckets = staging.build_catalog_versions(catalog, snapshots, [may(2)])
    versions.explain()
    stored_side, _, snapshot_side = capsys.readouterr().out.partition("Bucketed: true")
    assert (stored_side.count("Exchange"), snapshot_side.count("Exchange")) == (0, 1)

    loads.load_drops(warehouse, drops.path)
    expected = [
        (anime_id, "day 1" if anime_id < 25 else "day 2", anime_id < 25)
        for anime_id in range(75)
    ]
    assert collect_sorted(catalog.read(), "anime_id", "name", "deleted") == expected
    assert len(catalog.read().inputFiles()) == buckets.count
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("tastemill_")
    ]


def test_bucket_count_increases_when_catalog_grows(warehouse, drops, monkeypatch):
    monkeypatch.setattr(staging, "TITLES_PER_BUCKET", (5, 5))
    for day, (n_titles, n_buckets) in enumerate([(15, 3), (59, 3), (60, 12)], 1):
        loads.load_snapshot(warehouse, drops.snapshot(day, range(n_titles)))
        assert warehouse["catalog"].fact("buckets") == n_buckets
        assert collect_sorted(warehouse["catalog"].read(), "anime_id", "name") == [
            (i, f"day {day}") for i in range(n_titles)
        ]


def test_bucket_count_increases_for_snapshot_backlog(warehouse, drops, monkeypatch):
    monkeypatch.setattr(staging, "MOST_ROWS_MERGED_PER_BUCKET", 10, raising=False)
    for days, n_buckets in [([1], 3), ([2, 3], 3), ([4, 5, 6, 7, 8], 15)]:
        loads.load_in_order(
            warehouse, [Drop.at(drops.snapshot(day, range(30))) for day in days]
        )
        assert warehouse["catalog"].fact("buckets") == n_buckets
        assert collect_sorted(warehouse["catalog"].read(), "anime_id", "name") == [
            (i, f"day {days[-1]}") for i in range(30)
        ]


def test_stale_snapshot_is_skipped(warehouse, drops):
    loads.load_snapshot(warehouse, drops.snapshot(2, [2]))
    version = warehouse["catalog"].version()
    assert loads.load_snapshot(warehouse, drops.snapshot(1, [1])).outcome == "stale"
    assert warehouse["catalog"].version() == version


def test_rejects_snapshots_that_would_delete_all_titles(warehouse, drops):
    version = warehouse["catalog"].version()
    with pytest.raises(loads.EmptySnapshotError):
        loads.load_snapshot(warehouse, drops.snapshot(1, []))
    with pytest.raises(MissingDropError, match="anime_2024-05-02"):
        loads.load_snapshot(
            warehouse,
            write_csv(drops.folder / SYNOPSES.file_name(may(2)), SYNOPSES.headers, []),
        )
    with pytest.raises(InvalidDropError, match="is not named"):
        loads.load_snapshot(warehouse, drops.ratings(3))
    assert warehouse["catalog"].version() == version


def test_failed_file_blocks_only_later_files(warehouse, drops):
    drops.ratings(1, (7, 1, 8))
    write_csv(
        drops.folder / CATALOG.file_name(may(2)),
        CATALOG.headers,
        [(1, "name", "", "TV", 1)],
    )
    drops.ratings(2, (7, 1, 9))
    with pytest.raises(MissingDropError, match="anime_with_synopsis_2024-05-02"):
        loads.load_drops(warehouse, drops.path)
    assert collect_sorted(
        loads.read_daily_ratings(warehouse), "rating_id", "rating"
    ) == [(41, 8)]
    with pytest.raises(MissingDropError, match="elsewhere"):
        loads.load_drops(warehouse, f"{drops.path}/elsewhere")


def test_fully_rejected_file_is_marked_loaded_but_empty_file_is_not(warehouse, drops):
    drops.ratings(1, (7, 99, 8))
    drops.ratings(2)
    assert list(loads.load_drops(warehouse, drops.path).values()) == [
        ("applied", 0),
        ("empty", None),
    ]
    drops.ratings(2, (7, 1, 8))
    assert list(loads.load_drops(warehouse, drops.path).values()) == [
        ("duplicate", None),
        ("applied", 1),
    ]
    assert collect_sorted(loads.read_daily_ratings(warehouse)) == [
        (41, 7, 1, 8, may(2), 1, None)
    ]


def test_recreating_warehouse_resets_load_history_and_rating_ids(warehouse, drops):
    drops.snapshot(1, [], nameless=[4])
    drops.snapshot(2, [2])
    drops.ratings(2, (7, 2, 8))
    loads.load_drops(warehouse, drops.path)
    assert create_warehouse(warehouse).table_names() == ["catalog", "ratings"]
    assert list(loads.load_drops(warehouse, drops.path).values()) == [
        ("applied", 0),
        ("applied", 1),
        ("applied", 1),
    ]
    assert collect_sorted(warehouse["ratings"].read()) == [(1, 7, 2, 8)]


def test_backfill_loads_each_file_exactly_once_after_interruption(warehouse, frame):
    header = "user_id,anime_id,rating\n"
    files = [
        ("a/ratings_2020-01-01.csv", f"{header}1,1,8\n1,1,ten\n1,9,8\n"),
        ("b/ratings_2020-01-01.csv", "user_id\n1\n"),
        ("c/ratings_2020-01-01.csv", f"{header}2,1,7\n"),
    ]
    partial_archive, full_archive = (
        frame(files[:n], SCHEMAS["archive_files"]) for n in (2, 3)
    )
    with stopped_at(lambda table, _: table == "ratings"):
        backfill_ratings(warehouse, full_archive)
    assert [
        backfill_ratings(warehouse, archive)
        for archive in (partial_archive, full_archive, full_archive)
    ] == [1, 1, 0]
    assert collect_sorted(read_backfilled_ratings(warehouse)) == [
        (41, 1, 1, 8, files[0][0], 1),
        (42, 2, 1, 7, files[2][0], 1),
    ]
    quarantined = collect_sorted(
        warehouse["archive_quarantine"].read(), "record_no", "reason"
    )
    assert quarantined == [(2, "bad_number"), (3, "unknown_title")]
    assert [
        reason for _, reason in collect_sorted(warehouse["archive_files_read"].read())
    ] == [None, "missing_column", None]
