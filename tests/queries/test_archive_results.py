"""Check the archive scans against a reference implementation based on Python's CSV reader."""

from tastemill.queries import feeds, loads
from tastemill.sources.drops import CATALOG, RATINGS, SYNOPSES, Feed
from tests import by_hand
from tests.queries.running import of
from tests.support import assert_same_rows, sort_rows, fetch_one


def parse_feed_files(
    db, feed: Feed, columns: list[str] | None = None
) -> dict[str, list | None]:
    files = db.sql("FROM archive_files").fetchall()
    feed_files = (
        (key, body) for key, body in files if by_hand.file_date(key, feed.stem)
    )
    return {
        key: by_hand.parse_csv_records(body, columns or feed.headers)
        for key, body in feed_files
    }


def parse_title_id(text: str | None) -> int | None:
    return by_hand.number(text, 64, "[0-9]+")


def parse_rating_records(db) -> list[tuple]:
    rows = []
    for key, records in parse_feed_files(db, RATINGS).items():
        for record_no, fields in enumerate(records or [], 1):
            values = [
                by_hand.number(text, bits)
                for text, bits in zip(fields or [None] * 3, (64, 64, 32), strict=True)
            ]
            has_bad_number = fields and values.count(None) > fields.count(None)
            status = (
                "extra_fields"
                if fields is None
                else "bad_number" if has_bad_number else "ok"
            )
            rows.append(
                (key, record_no, by_hand.file_date(key, RATINGS.stem), *values, status)
            )
    return rows


def result(db, columns: str = "*") -> list[tuple]:
    return sort_rows(db.sql(f"SELECT {columns} FROM result").fetchall())


@of(feeds.csv_catalog_scan)
def test_catalog_scan_matches_reference(db):
    expected = [
        (
            key,
            record_no,
            by_hand.file_date(key, CATALOG.stem),
            parse_title_id(fields[0]),
            *fields[1:],
        )
        for key, records in parse_feed_files(db, CATALOG).items()
        for record_no, fields in enumerate(records or [], 1)
        if fields
    ]
    assert result(db) == sort_rows(expected)


@of(feeds.csv_ratings_scan)
def test_ratings_scan_matches_reference(db):
    assert result(db) == sort_rows(parse_rating_records(db))


@of(feeds.csv_paired_scan)
def test_paired_scan_joins_last_synopsis_from_sibling_file(db):
    catalogs = parse_feed_files(db, CATALOG, ["anime_id", "name"])
    expected = []
    for key, synopses in parse_feed_files(db, SYNOPSES).items():
        catalog_key = key.replace(SYNOPSES.stem, CATALOG.stem)
        if synopses is None or catalogs.get(catalog_key) is None:
            continue
        latest_by_id = {
            parse_title_id(fields[0]): fields[1:]
            for fields in synopses
            if fields and parse_title_id(fields[0]) is not None
        }
        for record_no, fields in enumerate(catalogs[catalog_key], 1):
            if fields:
                anime_id = parse_title_id(fields[0])
                expected.append(
                    (
                        catalog_key,
                        record_no,
                        anime_id,
                        fields[1],
                        anime_id in latest_by_id,
                        *latest_by_id.get(anime_id, [None] * 2),
                    )
                )
    assert result(db) == sort_rows(expected)


@of(feeds.archive_fault_report)
def test_fault_report_lists_all_skipped_files_and_records(db):
    expected = set()
    for feed in (CATALOG, SYNOPSES, RATINGS):
        for key, records in parse_feed_files(db, feed).items():
            extra_field_records = {
                (key, record_no)
                for record_no, fields in enumerate(records or [], 1)
                if fields is None
            }
            expected |= {(key, None)} if records is None else extra_field_records
    catalogs = parse_feed_files(db, CATALOG, ["anime_id", "name"])
    for key in parse_feed_files(db, SYNOPSES):
        if catalogs.get(key.replace(SYNOPSES.stem, CATALOG.stem)) is None:
            expected.add((key, None))
    assert set(result(db, "object_key, record_no")) == expected


@of(feeds.csv_catalog_scan, feeds.csv_paired_scan)
def test_scan_publishes_matching_subset_of_fault_report(db, results, query):
    db.register("faults", results[feeds.archive_fault_report])
    db.register("own", results.published(query, "archive_faults"))
    catalog_filter = "regexp_matches(object_key, '/anime_[-0-9]+[.]csv$')"
    synopsis_filter = "regexp_matches(object_key, '/anime_with_synopsis_[-0-9]+[.]csv$') AND record_no IS NULL"
    assert fetch_one(db, "SELECT count(*) FROM own") > 0
    assert_same_rows(
        db,
        "FROM own",
        f"FROM faults WHERE {catalog_filter if query is feeds.csv_catalog_scan else synopsis_filter}",
    )


@of(loads.archive_ratings_load)
def test_backfill_appends_valid_records_with_new_ids(db):
    catalog_ids = {
        anime_id
        for (anime_id,) in db.sql("SELECT anime_id FROM stored_catalog").fetchall()
    }
    expected = [
        (key, record_no, user_id, anime_id, rating)
        for key, record_no, _, user_id, anime_id, rating, _ in parse_rating_records(db)
        if user_id is not None and anime_id in catalog_ids and (rating or 0) > 0
    ]
    assert result(db, "* EXCLUDE (rating_id)") == sort_rows(expected)
    assert fetch_one(db, "SELECT count(DISTINCT rating_id) FROM result") == len(
        expected
    )
    assert fetch_one(db, "SELECT min(rating_id) FROM result") > fetch_one(
        db, "SELECT max(rating_id) FROM stored_ratings"
    )
