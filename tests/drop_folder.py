"""Helpers for writing small test drops, dated May 2024, to a landing folder."""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import date
from itertools import count
from pathlib import Path

from tastemill.sources.drops import CATALOG, RATINGS, SYNOPSES
from tests.support import write_csv


def may(day: int) -> date:
    return date(2024, 5, day)


class DropFolder:
    """Test landing folder whose files get strictly increasing modification times."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True)
        self.folder = folder
        self.path = str(folder)
        self._clock = count(1_700_000_000)

    def snapshot(
        self, day: int, anime_ids: Iterable[int], nameless: Iterable[int] = ()
    ) -> str:
        """Write catalog and synopses files, naming titles after the day. ``nameless`` IDs will fail validation."""
        names = {anime_id: f"day {day}" for anime_id in anime_ids} | dict.fromkeys(
            nameless, ""
        )
        self._write(
            CATALOG.file_name(may(day)),
            CATALOG.headers,
            [(*entry, "", "TV", 1) for entry in names.items()],
        )
        return self._write(
            SYNOPSES.file_name(may(day)),
            SYNOPSES.headers,
            [(anime_id, "", "a,\nb") for anime_id in names],
        )

    def ratings(self, day: int, *rows: tuple) -> str:
        """A whole day of ``(user_id, anime_id, rating)``."""
        return self._write(RATINGS.file_name(may(day)), RATINGS.headers, rows)

    def rating_piece(self, day: int, *rows: tuple) -> str:
        """One more piece of a day, as ``(line_no, user_id, anime_id, rating)``."""
        name = f"{RATINGS.file_name(may(day))}/part-{next(self._clock)}.csv"
        return self._write(name, ["line_no", *RATINGS.headers], rows)

    def named_piece(self, day: int, name: str, *rows: tuple) -> str:
        """A piece of a day whose lines are just ``(user_id, anime_id, rating)``."""
        return self._write(
            f"{RATINGS.file_name(may(day))}/{name}", RATINGS.headers, rows
        )

    def _write(self, name: str, header: list[str], records: Iterable[tuple]) -> str:
        path = write_csv(self.folder / name, header, records)
        mtime = next(self._clock)
        os.utime(path, (mtime, mtime))
        return path
