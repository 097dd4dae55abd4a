"""Entry point for storage notifications: route each file to its load and record the outcome in a ledger."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import Any, NamedTuple
from urllib.parse import unquote_plus

from pyspark.sql import DataFrame

from tastemill.plans.loads import DROPS_PER_BATCH, LoadResult, load_in_order
from tastemill.runtime import small_frame
from tastemill.sources.drops import Drop
from tastemill.sources.files import HadoopFileSystem
from tastemill.sources.warehouse import Table, Warehouse

LEDGER_SCHEMA = (
    "event_id bigint, record_no int, object_key string, outcome string, n_rows bigint"
)

# Maps a notification's bucket and key to a path that Spark can read.
PathResolver = Callable[[str | None, str], str]


class Notification(NamedTuple):
    """A storage event with the ``(bucket, key)`` of each file it references."""

    event_id: int
    records: Sequence[tuple[str | None, str | None]]

    @classmethod
    def from_s3_event(cls, event_id: int, event: Mapping[str, Any]) -> Notification:
        """Parse an S3 object-created event, decoding its URL-encoded keys."""
        objects = (record["s3"] for record in event.get("Records") or ())
        return cls(
            event_id,
            [
                (s3["bucket"]["name"], unquote_plus(s3["object"]["key"]))
                for s3 in objects
            ],
        )

    @property
    def label(self) -> str:
        return f"event {self.event_id}"


def make_path_resolver(root: str) -> PathResolver:
    """Return a resolver that builds ``<root><bucket>/<key>``, for a root such as ``s3a://`` or ``/mnt/buckets/``."""
    return lambda bucket, key: f"{root}{bucket}/{key}"


def iter_notifications_by_time(events: DataFrame) -> Iterator[Notification]:
    """Yield non-empty notifications in time order from a log of ``(event_id, event_time, records)``.

    The log has only a few rows per delivered file.
    """
    for event in (
        events.filter("size(records) > 0")
        .orderBy("event_time", "event_id")
        .toLocalIterator()
    ):
        yield Notification(
            event.event_id, [record or (None, None) for record in event.records]
        )


def handle_notification(
    warehouse: Warehouse, notification: Notification, resolve_path: PathResolver
) -> list[LoadResult]:
    """Load a notification's files in order and record their outcomes in the ``file_ledger`` table.

    In addition to the usual load outcomes, a key that is not a synopsis or ratings file is ``ignored``, and a missing
    file is reported as ``empty``. Idempotent: a redelivered notification is a no-op and returns the same results.
    """
    handle_notifications(warehouse, [notification], resolve_path)
    ledger = get_file_ledger(warehouse)
    entries = sorted(ledger.read([ledger.find(notification.label)]).collect())
    return [LoadResult(entry.outcome, entry.n_rows) for entry in entries]


def handle_notifications(
    warehouse: Warehouse,
    notifications: Iterable[Notification],
    resolve_path: PathResolver,
) -> None:
    """Process a backlog like :func:`handle_notification`, in batches that share Spark jobs."""
    ledger = get_file_ledger(warehouse)
    for batch in batched(notifications, DROPS_PER_BATCH):
        new_events = {
            event.label: event for event in batch if not ledger.find(event.label)
        }.values()
        routes = {
            (event.event_id, record_no): _route_record(
                warehouse,
                resolve_path,
                bucket,
                key,
                f"{event.label} record {record_no}",
            )
            for event in new_events
            for record_no, (bucket, key) in enumerate(event.records, 1)
        }
        drops = {
            record_id: route
            for record_id, route in routes.items()
            if isinstance(route, Drop)
        }
        results = routes | dict(
            zip(drops, load_in_order(warehouse, drops.values()), strict=True)
        )
        _write_ledger_entries(ledger, new_events, results)


def get_file_ledger(warehouse: Warehouse) -> Table:
    """Return the ledger table, creating it if needed. It has one row per processed notification record."""
    return warehouse["file_ledger"].create_if_absent(LEDGER_SCHEMA)


def _write_ledger_entries(
    ledger: Table,
    events: Collection[Notification],
    results: Mapping[tuple[int, int], LoadResult],
) -> None:
    """Write the ledger entries for several events in one pass, then commit them under each event's label."""
    entries = [
        (event.event_id, record_no, key, *results[event.event_id, record_no])
        for event in events
        for record_no, (_, key) in enumerate(event.records, 1)
    ]
    entries_df = small_frame(ledger.spark, entries, LEDGER_SCHEMA).selectExpr(
        "*", "event_id AS event"
    )
    staged_files = ledger.write_parts(entries_df, "event")[0] if entries else {}
    for event in events:
        if event.records:
            ledger.append(staged_files[str(event.event_id)], event.label)
        else:
            ledger.note(event.label)


def _route_record(
    warehouse: Warehouse,
    resolve_path: PathResolver,
    bucket: str | None,
    key: str | None,
    origin: str,
) -> Drop | LoadResult:
    """Return the drop that a record references, or the record's outcome if there is nothing to load."""
    drop = Drop.at(key, origin) if key and "/" in key else None
    if drop is None:
        return LoadResult("ignored")
    path = resolve_path(bucket, key)
    return (
        drop._replace(path=path)
        if HadoopFileSystem(warehouse.spark, path).exists(path)
        else LoadResult("empty")
    )
