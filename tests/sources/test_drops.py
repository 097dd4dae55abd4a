import csv
import io
import random
from datetime import date

import pandas as pd
import pytest

from tastemill import runtime
from tastemill.sources import csv_records, drops
from tastemill.sources.drops import CATALOG, RATINGS, SYNOPSES
from tastemill.sources.files import HadoopFileSystem
from tastemill.sources.large_csv import cut_at_records
from tastemill.sources.tables import SCHEMAS
from tests.support import collect_sorted, write_csv

MONDAY = date(2024, 5, 6)
TUESDAY = date(2024, 5, 7)

# Synthetic values that CSV readers and writers often corrupt.
EDGE_CASE_VALUES = [
    *('"', '""a', "a,b", "\\", '\\"', "  ", "#", "NA", "x" * 50_000),
    *(
        "a\nb",
        "a\r\nb",
        "a\rb",
        "end\r",
        "\n",
        "é😀\t",
        "\0",
        "a\0b",
        "\ufeffa",
        "a\x85b\u2028c",
    ),
]


@pytest.mark.parametrize(
    ("path", "feed"),
    [
        ("in/ratings_2024-05-06.csv", RATINGS),
        ("in/anime_with_synopsis_2024-05-06.csv", SYNOPSES),
        ("in/anime_2024-05-06.csv", None),
        ("in/Ratings_2024-05-06.csv", None),
        ("in/old_ratings_2024-05-06.csv", None),
        ("in/ratings_2024-02-30.csv", None),
        ("in/ratings_2024-05-06.csv.tmp", None),
    ],
)
def test_drop_detection_requires_exact_file_name_match(path, feed):
    assert drops.Drop.at(path) == (feed and drops.Drop(feed, MONDAY, path))


def test_sibling_catalog_path_is_in_same_directory():
    sibling_path = drops.get_sibling_catalog_path(
        "anime_with_synopsis/anime_with_synopsis_2024-05-06.csv"
    )
    assert sibling_path == "anime_with_synopsis/anime_2024-05-06.csv"


def test_each_file_uses_its_own_header_and_numbers_rows_from_one(spark, tmp_path):
    content_by_date = {
        MONDAY: '\ufeff"rating",note,user_id,anime_id\r\n8.0,x,1,2\r\n\r\nten,x,NA,3\r\n7',
        TUESDAY: "user_id,anime_id,rating\n4,5,-1\n",
        date(2024, 5, 8): "user_id,anime_id,rating\n6,7,8\n",
        date(2024, 5, 9): "",
    }
    for file_date, content in content_by_date.items():
        (tmp_path / RATINGS.file_name(file_date)).write_bytes(content.encode())
    assert collect_sorted(
        drops.read_drops(spark, RATINGS, map(str, tmp_path.iterdir()))
    ) == [
        (MONDAY, 1, 1, 2, 8, False),
        (MONDAY, 2, None, 3, None, False),
        (MONDAY, 3, None, None, 7, False),
        (TUESDAY, 1, 4, 5, -1, False),
        (date(2024, 5, 8), 1, 6, 7, 8, False),
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_preserves_quoted_line_breaks_and_flags_extra_fields(spark, tmp_path, end):
    records = [
        "MAL_ID,Genres,sypnopsis",
        '1,x,"a\r\nb\nc\rd"',
        "",
        "2,x,plain",
        '3,"short, \nbut fine"',
        "4,x,a, b",
    ]
    path = tmp_path / SYNOPSES.file_name(MONDAY)
    path.write_bytes(end.join([*records, '5,x,"a\nb",', "6,x,last"]).encode())
    assert collect_sorted(
        drops.read_drops(spark, SYNOPSES, [str(path)]),
        "mal_id",
        "sypnopsis",
        "extra_fields",
    ) == [
        (1, "a\r\nb\nc\rd", False),
        (2, "plain", False),
        (3, None, False),
        (4, "a", True),
        (5, "a\nb", True),
        (6, "last", False),
    ]


def test_preserves_row_order_across_input_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "LARGEST_UNCUT_FILE", 1024)
    monkeypatch.delattr(csv_records, "cut_at_records")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    path = write_csv(
        tmp_path / RATINGS.file_name(MONDAY),
        RATINGS.headers,
        ((user_id, 1, 1) for user_id in range(1, 601)),
    )
    assert collect_sorted(
        drops.read_drops(session, RATINGS, [path]), "line_no", "user_id"
    ) == [(i, i) for i in range(1, 601)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_multiline_csv_is_split_at_record_boundaries(
    spark, tmp_path, monkeypatch, end
):
    # Synthetic values that resemble records or field boundaries, plus one that spans several blocks.
    rng = random.Random(1)
    fragments = ['"', '""', ",", "\n", "\r\n", '",', ',"', '\n7,x,"y"\n', "word ", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(400)]
    texts[100:220], texts[300] = ["no quotes at all"] * 120, "8,x,y\n" * 600
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=end).writerows(
        [SYNOPSES.headers, *zip(range(400), reversed(texts), texts)]
    )
    large_file = tmp_path / SYNOPSES.file_name(MONDAY)
    malformed_records = [
        '400,x,a 5" disk',
        "",
        '401,x,"too\nmany",fields',
        '402,"few\n"',
    ] * 30
    large_file.write_bytes(
        f"\ufeff{buffer.getvalue()}{end.join(malformed_records)}".encode()
    )
    paths = [
        str(large_file),
        write_csv(
            tmp_path / SYNOPSES.file_name(TUESDAY),
            SYNOPSES.headers,
            [(1, "x", "small")],
        ),
    ]
    unsplit_rows = collect_sorted(drops.read_drops(spark, SYNOPSES, paths))
    assert len(unsplit_rows) == 491 and [row[4] for row in unsplit_rows[:400]] == texts

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    monkeypatch.setattr(csv_records, "LARGEST_UNCUT_FILE", 1024)
    assert collect_sorted(drops.read_drops(session, SYNOPSES, paths)) == unsplit_rows
    parts_dir = cut_at_records(session, str(large_file))
    assert len(HadoopFileSystem(session, parts_dir).names(parts_dir)) > 15


def make_messy_csv(feed: drops.Feed, fragments: list[str], seed: int) -> str:
    """Generate CSV with shuffled and extra columns, mixed line endings, redundant quotes, and blank and short rows."""
    rng = random.Random(seed)
    fields = rng.sample([*feed.fields, drops.Field("note")], len(feed.fields) + 1)

    def make_value(field: drops.Field) -> str:
        is_string = field.data_type == "string"
        text = (
            "".join(rng.choices(fragments, k=rng.randint(0, 3)))
            if is_string
            else str(rng.randint(1, 99))
        )
        is_quoted = set(text) & set(',"\r\n') or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    lines = [",".join(field.header for field in fields)]
    lines += [
        ",".join(map(make_value, fields[: rng.choice([0, 2, *[len(fields)] * 10])]))
        for _ in range(900)
    ]
    return "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)


@pytest.mark.parametrize(
    "largest_uncut", [1 << 20, 1024], ids=["small files", "large files"]
)
@pytest.mark.parametrize(
    "feed", [CATALOG, SYNOPSES, RATINGS], ids=lambda feed: feed.stem
)
def test_messy_csv_parsing_matches_pandas(
    spark, tmp_path, monkeypatch, feed, largest_uncut
):
    session = spark.newSession()
    input_dir = tmp_path / "é 5% +"
    expected = []
    input_dir.mkdir()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    monkeypatch.setattr(csv_records, "LARGEST_UNCUT_FILE", largest_uncut)
    for day, line_breaks in enumerate(
        [[], ["\r"], ["\n", "\r\n"], ["\r", "\n", "\r\n"]], 1
    ):
        path = input_dir / feed.file_name(date(2024, 5, day))
        path.write_bytes(
            make_messy_csv(feed, ["TV", " ", "é", ",", '"', *line_breaks], day).encode()
        )
        for line_no, row in enumerate(
            pd.read_csv(path, dtype=str, keep_default_na=False)[feed.headers].values, 1
        ):
            values = (
                text and (text if f.data_type == "string" else int(text))
                for f, text in zip(feed.fields, row)
            )
            expected.append(
                (
                    date(2024, 5, day),
                    line_no,
                    *(value or None for value in values),
                    False,
                )
            )
    assert (
        collect_sorted(drops.read_drops(session, feed, map(str, input_dir.iterdir())))
        == expected
    )


def test_part_files_use_their_own_headers_and_number_rows_in_file_name_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "LARGEST_UNCUT_FILE", 100)
    drop_dir = tmp_path / "new files" / SYNOPSES.file_name(MONDAY)
    long_text = "long\n" * 30
    write_csv(drop_dir / "a.csv", SYNOPSES.headers, [(1, "x", "first")])
    write_csv(drop_dir / "b.csv", SYNOPSES.headers, [(2, "x", long_text)])
    write_csv(drop_dir / "c.csv", SYNOPSES.headers[::-1], [("last", "x", 3)])
    actual = collect_sorted(
        drops.read_drops(spark, SYNOPSES, [str(drop_dir)]),
        "line_no",
        "mal_id",
        "sypnopsis",
    )
    assert actual == [(1, 1, "first"), (2, 2, long_text), (3, 3, "last")]


def test_missing_and_invalid_files_raise(spark, tmp_path):
    path = tmp_path / CATALOG.file_name(MONDAY)
    with pytest.raises(drops.MissingDropError):
        drops.read_drops(spark, CATALOG, [str(path)])
    with pytest.raises(drops.InvalidDropError, match="episodes"):
        drops.read_drops(
            spark, CATALOG, [write_csv(path, ["anime_id", "name", "genre", "type"], [])]
        )


def test_unterminated_quote_raises_but_mid_field_quote_is_literal(spark, tmp_path):
    path = tmp_path / RATINGS.file_name(MONDAY)
    path.write_text('user_id,anime_id,rating,note\n1,1,8,a 5" disk\n2,1,9,\n')
    assert collect_sorted(drops.read_drops(spark, RATINGS, [str(path)]), "user_id") == [
        (1,),
        (2,),
    ]
    path.write_text('user_id,anime_id,rating,note\n1,1,8,"cut off\n2,1,9,\n')
    with pytest.raises(drops.InvalidDropError, match="inside quotes"):
        drops.read_drops(spark, RATINGS, [str(path)])


def test_write_drops_round_trips_text_and_never_overwrites(spark, frame, tmp_path):
    rows = [
        (MONDAY, i, i, text, text) for i, text in enumerate([*EDGE_CASE_VALUES, None])
    ]
    feed_df = frame(rows, SCHEMAS["synopsis_feed"])
    written_paths = drops.write_drops(feed_df, SYNOPSES, str(tmp_path))
    assert collect_sorted(
        drops.read_drops(spark, SYNOPSES, written_paths.values())
    ) == [(*row, False) for row in rows]
    with pytest.raises(FileExistsError):
        drops.write_drops(feed_df, SYNOPSES, str(tmp_path))


def test_reexporting_a_date_overwrites_only_that_partition(spark, frame, tmp_path):
    schema = "line_no int, text string, file_date date"
    output_dir = str(tmp_path)
    monday_rows = [(i, text, MONDAY) for i, text in enumerate(EDGE_CASE_VALUES)]
    drops.write_dated_csv(
        frame([*monday_rows, (100, "old", TUESDAY)], schema), output_dir
    )
    drops.write_dated_csv(frame([(101, "", TUESDAY)], schema), output_dir)
    assert collect_sorted(drops.read_dated_csv(spark, output_dir, schema)) == [
        *monday_rows,
        (101, None, TUESDAY),
    ]


def test_splitting_large_file_writes_one_compressed_copy(spark, tmp_path, monkeypatch):
    temp_dirs = []
    create_temp_dir = runtime.TemporaryFolder
    monkeypatch.setattr(
        runtime,
        "TemporaryFolder",
        lambda *args: temp_dirs.append(create_temp_dir(*args)) or temp_dirs[-1],
    )
    session = spark.newSession()
    records = [(str(i), "x", "a line\n" * 20) for i in range(300)]
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    path = write_csv(tmp_path / SYNOPSES.file_name(MONDAY), SYNOPSES.headers, records)
    parts_dir = cut_at_records(session, path)
    fs = HadoopFileSystem(session, path)
    assert len(temp_dirs) == 1 and len(fs.names(parts_dir)) == 3
    assert fs.size(parts_dir) < fs.size(path) / 2
    assert collect_sorted(
        session.read.csv(parts_dir, header=True, multiLine=True), *SYNOPSES.headers
    ) == sorted(records)
