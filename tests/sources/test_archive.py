import csv
import io
import random

from tastemill.sources import archive
from tastemill.sources.drops import CATALOG
from tastemill.sources.tables import SCHEMAS
from tests import by_hand
from tests.support import sort_rows, collect_sorted


def make_random_csv(rng: random.Random) -> str:
    """Generate valid synthetic CSV whose fields are random combinations of special characters and values."""
    header = rng.sample([*CATALOG.headers, "extra"], 6)
    fragments = ['"', ",", "\n", "\r\n", "\\", " ", "NA", "7", "é", "😀"]
    records = [
        [
            "".join(rng.choices(fragments, k=rng.randrange(4)))
            for _ in range(rng.choice([0, 1, 5, 6, 6, 6, 7]))
        ]
        for _ in range(rng.randrange(8))
    ]
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
        [header, *records]
    )
    return rng.choice(["", "\ufeff", line_ending]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_ending])
    )


def test_scan_matches_python_parser_on_random_files(frame):
    rng = random.Random(0)
    files = [(f"lot{i}/anime_2024-05-01.csv", make_random_csv(rng)) for i in range(300)]
    expected = [
        (key, record_no, by_hand.number(fields[0], 64, "[0-9]+"), *fields[1:])
        for key, content in files
        for record_no, fields in enumerate(
            by_hand.parse_csv_records(content, CATALOG.headers), 1
        )
        if fields
    ]
    assert collect_sorted(
        archive.scan_catalog(frame(files, SCHEMAS["archive_files"])).drop("file_date")
    ) == sort_rows(expected)


def test_long_field_is_not_truncated(frame):
    name = 'a ""quoted"",\nline ' * 50_000
    files_df = frame(
        [("lot/anime_2024-05-01.csv", f'anime_id,name\n1,"{name}"\n')],
        SCHEMAS["archive_files"],
    )
    assert archive.scan_catalog(
        files_df, ["anime_id", "name"]
    ).first().name == name.replace('""', '"')


def test_reports_reason_for_each_scan_error(frame):
    synopsis_header = "MAL_ID,Genres,sypnopsis\n"
    files = {
        "a/anime_with_synopsis_2024-05-01.csv": synopsis_header,
        "b/anime_with_synopsis_2024-05-01.csv": synopsis_header,
        "b/anime_2024-05-01.csv": "anime_id,Name\n",
        "c/ratings_2024-05-01.csv": "\ufeff\n",
        "d/ratings_2024-05-01.csv": "user_id,anime_id,rating\n1,2,3\n1,2,3,4\n",
        "d/notes.txt": "not a drop",
    }
    assert collect_sorted(
        archive.find_scan_errors(frame(files.items(), SCHEMAS["archive_files"]))
    ) == [
        ("a/anime_with_synopsis_2024-05-01.csv", None, "missing_sibling"),
        ("b/anime_2024-05-01.csv", None, "missing_column"),
        ("b/anime_with_synopsis_2024-05-01.csv", None, "unusable_sibling"),
        ("c/ratings_2024-05-01.csv", None, "empty_file"),
        ("d/ratings_2024-05-01.csv", 2, "extra_fields"),
    ]
