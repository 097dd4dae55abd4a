"""The smallest input tables, extended with synthetic edge-case rows."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastemill.sources.tables import SCHEMAS, table_path

HUGE_ID = 2**62
DAY_WITHOUT_IDS = date(2024, 5, 5)
DAY_WITHOUT_SYNOPSES = date(2024, 5, 6)
DAY_WITHOUT_CATALOG = date(2024, 5, 7)
LAST_DAY = date(2024, 5, 14)
EDGE_CASE_TEXT = (
    ' "quoted", back\\slash\r\nsecond\rline\n\n#third &amp;quot; it&#039;s \t'
)

EDGE_CASE_ROWS = {
    "stored_catalog": [
        (
            -7,
            "Minus",
            "",
            "TV",
            0,
            "Cafe\u0301 café CAFÉ a.b don't _x R2D2 cats cat's Zoë",
            False,
        ),
        (HUGE_ID, "Huge", "Drama ", "Movie ", 32767, "", False),
        (HUGE_ID + 1, "Never rated", "", "", None, "the and of", False),
        (HUGE_ID + 2, "Gone", "", "OVA", 1, "", True),
    ],
    "stored_ratings": [
        # Duplicate (user, title) pairs, a user who rated only a deleted title, an orphaned rating,
        # and out-of-range ratings.
        *((HUGE_ID + 100 + i, -1, -7, 6 + i % 3) for i in range(200)),
        (HUGE_ID + 1, HUGE_ID, HUGE_ID + 2, 9),
        (HUGE_ID + 2, -1, HUGE_ID + 99, 7),
        (HUGE_ID + 3, -1, HUGE_ID, 11),
        (HUGE_ID + 4, -2, HUGE_ID, 0),
    ],
    "catalog_feed": [
        (DAY_WITHOUT_IDS, 1, None, "Nameless", None, None, None),
        *[(DAY_WITHOUT_SYNOPSES, 1, -7, "Minus", None, "TV", "12.0")] * 50,
        (DAY_WITHOUT_SYNOPSES, 2, HUGE_ID + 2, None, None, None, None),
        (
            DAY_WITHOUT_SYNOPSES,
            HUGE_ID,
            HUGE_ID + 3,
            EDGE_CASE_TEXT,
            "Unknown",
            "NA",
            "Unknown",
        ),
        (LAST_DAY, HUGE_ID, -7, "Minus", None, "TV", "-1"),
        (LAST_DAY, HUGE_ID + 1, HUGE_ID, "Huge", None, "Music", "032767"),
    ],
    "synopsis_feed": [
        (DAY_WITHOUT_CATALOG, 1, HUGE_ID + 50, "Drama", "zzzunknownzzz only"),
        (LAST_DAY, HUGE_ID, HUGE_ID, EDGE_CASE_TEXT, EDGE_CASE_TEXT),
    ],
    "ratings_feed": [
        (DAY_WITHOUT_IDS, 1, 1, None, 8),
        *[(DAY_WITHOUT_CATALOG, HUGE_ID, HUGE_ID + 5, HUGE_ID + 3, 9)] * 50,
        (DAY_WITHOUT_CATALOG, 1, None, None, None),
        (DAY_WITHOUT_CATALOG, 2, -1, -7, 8),
    ],
    "archive_files": [
        (
            "odd/ratings_2024-02-29.csv",
            '\ufeff\r\n"rating",x,user_id,anime_id\r\n8.0,"a\r\nb",-3,-7\r\n\r\n 9,,1,-7',
        ),
        ("odd/ratings_2023-02-29.csv", "user_id,anime_id,rating\n1,-7,8\n"),
        (
            "odd/ratings_2024-03-01.csv",
            f"user_id,anime_id,rating\n1,-7,{2**31}\n{2**63},-7,8\n1,-7\n1,-7,8,\n,,\n",
        ),
        ("ratings_2024-03-01.csv", "user_id,anime_id,rating\n1,-7,8\n"),
        (
            "odd/anime_2024-03-01.csv",
            'anime_id,name,genre,type,episodes\n1,"""",\\,"NA",""\n-2,b\n3.0,c,,,\n1,d,,,,\n',
        ),
        (
            "odd/anime_with_synopsis_2024-03-01.csv",
            'sypnopsis,MAL_ID,Genres\nfirst,1,\n"a,\n""b""",1,g\nlong,1,,\n,,x',
        ),
    ],
    "drop_events": [
        (
            1,
            datetime(2024, 5, 6),
            [None, ("b", f"in/anime_with_synopsis_{DAY_WITHOUT_CATALOG}.csv")],
        ),
        (
            2,
            datetime(2024, 5, 6),
            [("b", f"in/anime_with_synopsis_{DAY_WITHOUT_SYNOPSES}.csv")] * 2,
        ),
        (
            3,
            datetime(2024, 5, 7),
            [("b", f"in/anime_with_synopsis_{DAY_WITHOUT_IDS}.csv")],
        ),
        (
            4,
            datetime(2024, 5, 7),
            [
                ("b", f"in/ratings_{day}.csv")
                for day in (DAY_WITHOUT_IDS, DAY_WITHOUT_CATALOG)
            ],
        ),
        (
            5,
            datetime(2024, 5, 7),
            [("b", f"ratings_{LAST_DAY}.csv"), ("b", "in/ratings_2024-13-01.csv")],
        ),
    ],
    "reco_requests": [
        (1, datetime(2024, 5, 1), -1, 2000, 0),
        (2, datetime(2024, 5, 1), HUGE_ID, 3, None),
        (3, datetime(2024, 5, 1), -2, -1, None),
    ],
    "stop_words": [("cafe",), ("cafe",)],
}


def write_edge_case_tables(source: str, target: Path) -> str:
    for name in SCHEMAS:
        table = pq.read_table(table_path(source, name))
        records = [
            dict(zip(table.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS[name]
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(records, table.schema)]),
            table_path(target, name),
        )
    return str(target)
