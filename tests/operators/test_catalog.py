import random
from datetime import date

from tastemill.operators import catalog, feed_reports
from tastemill.operators.constraints import CATALOG_TABLE
from tastemill.sources.tables import SCHEMAS
from tests.support import sort_rows, collect_sorted

DAY = date(2024, 5, 1)
DAYS = [date(2024, 5, day) for day in (1, 2, 4, 5, 9)]
CHECKED_SCHEMA = f"{CATALOG_TABLE.schema.removesuffix(', deleted boolean')}, file_date date, reason string"


def prepare_and_check_snapshots(frame, titles: list[tuple], synopses: list[tuple] = ()):
    feeds = (
        frame([(DAY, line_no, *row) for line_no, row in enumerate(rows)], SCHEMAS[name])
        for rows, name in ((titles, "catalog_feed"), (synopses, "synopsis_feed"))
    )
    return catalog.validate_snapshots(catalog.prepare_snapshots(*feeds))


def test_snapshot_is_cleaned_and_deduplicated(frame):
    titles = [
        (1, "overruled", "Action", "TV", "1"),
        (1, "Tom &amp; Jo&#039;s", "Action", "TV", "12"),
        (2, "a &gt; b &lt; c", "NA", None, "Unknown"),
        (3, " X ", "Unknown", "Unknown", "1"),
        (4, "It's", None, "OVA", "2.0"),
        (None, "no id", None, None, None),
    ]
    synopses = [
        (1, "Drama", "overruled"),
        (1, "Drama", 'A "b", c'),
        (2, "Sci-Fi", "Sorry. No synopsis yet."),
        (3, "Drama", "no synopsis here"),
        (9, "Drama", "orphan"),
    ]
    assert collect_sorted(
        prepare_and_check_snapshots(frame, titles, synopses),
        "anime_id",
        *catalog.ATTRIBUTES,
        "reason",
    ) == [
        (1, "Tom & Jos", "Action", "TV", 12, 'A "b", c', None),
        (2, "a >; b &lt; c", "Sci-Fi", "", None, "", None),
        (3, " X ", "", "Unknown", 1, "no synopsis here", None),
        (4, "Its", "", "OVA", 2, "", None),
    ]


def test_validation_applies_to_cleaned_values(frame):
    cases = [
        (("😀" * 150 + "'", "&amp;" * 188, "t" * 11, "32767"), None),
        (("nan", "", "TV", "1"), "null_name"),
        (("n" * 151, "", "TV", "1"), "long_name"),
        (("name", "g" * 189, "TV", "1"), "long_genre"),
        (("name", "", "t" * 12, "1"), "long_type"),
        *(
            (("name", "", "TV", episodes), "bad_episodes")
            for episodes in ("32768", "unknown", "12+", "-1", " 1")
        ),
    ]
    reasons = collect_sorted(
        prepare_and_check_snapshots(
            frame, [(i, *title) for i, (title, _) in enumerate(cases)]
        ),
        "anime_id",
        "reason",
    )
    assert reasons == [(i, reason) for i, (_, reason) in enumerate(cases)]


def test_multi_day_merge_matches_sequential_merges(frame):
    rng = random.Random(1)
    state = {
        title: ("stored", 1, rng.random() < 0.4, None) for title in range(0, 300, 2)
    }
    existing_rows = [
        (title, name, "", "", n, "", deleted, loaded)
        for title, (name, n, deleted, loaded) in state.items()
    ]
    feed_rows = []
    expected = []
    first_known_steps = dict.fromkeys(state, 0)
    for step, day in enumerate(DAYS, 1):
        for title in range(300):
            status = rng.choice(["absent", "accepted", "rejected"])
            episodes = rng.choice([None, step])
            if status != "absent":
                feed_rows.append(
                    (
                        title,
                        str(day),
                        "",
                        "",
                        episodes,
                        "",
                        day,
                        None if status == "accepted" else "long_name",
                    )
                )
            if status == "accepted":
                state[title] = (str(day), episodes, False, day)
                first_known_steps.setdefault(title, step)
            elif status == "absent" and title in state:
                state[title] = (*state[title][:2], True, state[title][3])
        expected += [(day, title, *values) for title, values in state.items()]
    skipped_row = (999, "skipped day", "", "", 1, "", date(2024, 5, 3), None)

    tables = frame(existing_rows, f"{CATALOG_TABLE.schema}, last_loaded date"), frame(
        [*feed_rows, skipped_row], CHECKED_SCHEMA
    )
    columns = (
        "snapshot_date",
        "anime_id",
        "name",
        "episodes",
        "deleted",
        "last_loaded",
    )
    assert collect_sorted(
        catalog.merge_snapshots(*tables, DAYS), *columns
    ) == sort_rows(expected)
    assert (
        dict(catalog.find_first_known_steps(*tables, DAYS).collect())
        == first_known_steps
    )


def test_feed_without_title_ids_reports_no_changes(frame):
    feed_df = frame(
        [(DAY, 1, None, "no id", None, None, None)], SCHEMAS["catalog_feed"]
    )
    catalog_df = frame([(1, "a", "", "TV", 1, "", False)], CATALOG_TABLE.schema)
    assert feed_reports.detect_key_changes(feed_df, catalog_df).collect() == []
    assert (
        feed_reports.soft_delete_impact(
            feed_df, catalog_df, frame([], SCHEMAS["stored_ratings"])
        ).collect()
        == []
    )


def test_audit_counts_violations_independently_per_rule(frame):
    titles = [
        (1, "n" * 151, "", "", 1, "", True),
        *[(2, "b", "g" * 189, "t" * 12, 1, "", False)] * 2,
    ]
    ratings = [(1, 1, 1, 0), (1, 1, 1, 11), (2, 1, 9, 5), (3, 2, 2, 5)]
    audit_df = feed_reports.warehouse_audit(
        frame(titles, CATALOG_TABLE.schema), frame(ratings, SCHEMAS["stored_ratings"])
    )
    assert collect_sorted(audit_df) == [
        ("duplicate_rating_id", True, 1),
        ("duplicate_title_id", True, 1),
        ("hidden_rating", False, 2),
        ("long_genre", True, 2),
        ("long_name", True, 1),
        ("long_type", True, 2),
        ("off_scale_rating", False, 2),
        ("orphan_rating", True, 1),
        ("repeated_pair", False, 1),
    ]
