from urllib.parse import quote_plus

import pytest

from tastemill.plans.notifications import (
    Notification,
    get_file_ledger,
    handle_notification,
    make_path_resolver,
)
from tastemill.plans.warehouse_setup import create_warehouse
from tests.support import collect_sorted, stopped_at


@pytest.fixture
def announce(warehouse, tmp_path):
    """Return ``announce(event_id, *paths)``, which builds and handles an S3 event notification for the given files."""
    create_warehouse(warehouse)

    def handle_event(event_id: int, *paths: str) -> list[tuple]:
        keys = (
            quote_plus(path.removeprefix(f"{tmp_path}/bucket/"), safe="/")
            for path in paths
        )
        event = {
            "Records": [
                {"s3": {"bucket": {"name": "bucket"}, "object": {"key": key}}}
                for key in keys
            ]
        }
        return handle_notification(
            warehouse,
            Notification.from_s3_event(event_id, event),
            make_path_resolver(f"{tmp_path}/"),
        )

    return handle_event


def test_every_record_is_handled_in_order(warehouse, drops, announce):
    early_ratings = drops.ratings(3, (1, 5, 8))
    late_ratings = drops.ratings(1, (2, 5, 8))
    snapshot = drops.snapshot(2, [5, 6])
    expected_by_path = {
        early_ratings: ("applied", 0),
        drops.snapshot(9, []): ("empty", None),
        snapshot: ("applied", 2),
        drops.snapshot(1, [7]): ("stale", None),
        late_ratings: ("applied", 1),
        f"{drops.path}/anime_2024-05-02.csv": ("ignored", None),
        f"{drops.path}/ratings_2024-05-30.csv": ("empty", None),
    }
    assert announce(1, *expected_by_path) == list(expected_by_path.values())
    assert announce(1, *expected_by_path) == list(expected_by_path.values())
    assert announce(2, snapshot, early_ratings) == [("duplicate", None)] * 2
    assert collect_sorted(warehouse["ratings"].read()) == [(1, 2, 5, 8)]
    assert get_file_ledger(warehouse).read().count() == len(expected_by_path) + 2


def test_retry_after_failure_before_ledger_write_is_not_marked_duplicate(
    warehouse, drops, announce
):
    paths = drops.snapshot(1, [5]), drops.ratings(1, (1, 5, 8))
    with stopped_at(lambda _, label: label == "event 1"):
        announce(1, *paths)
    assert announce(1, *paths) == [("applied", 1), ("applied", 1)]
    assert warehouse["ratings"].read().count() == 1
