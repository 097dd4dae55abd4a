"""Naming conventions, readers and writers for the daily CSV drops.

A drop is named ``<stem>_<yyyy-mm-dd>.csv``. It is either a single file or a folder of *part files*, each with
its own header. In both cases, large drops are parsed in parallel.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.functions.cleaning import parse_integer
from tastemill.runtime import small_frame
from tastemill.sources.csv_records import (
    CsvLayout,
    UnclosedQuoteError,
    number_records,
    read_records,
)
from tastemill.sources.files import DataFile, HadoopFileSystem

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Keep each part file small enough for a single task.
RECORDS_PER_PART = 1_000_000
MAX_CONCURRENT_HEADER_READS = 16


class InvalidDropError(ValueError):
    """Raised when a file cannot be loaded as the expected drop."""


class MissingDropError(InvalidDropError):
    """Raised when a required input file does not exist."""


class Field(NamedTuple):
    """A CSV field identified by its header name. Its DataFrame ``column`` is that name in lowercase."""

    header: str
    data_type: str = "string"

    @property
    def column(self) -> str:
        return self.header.lower()


# A record's position in its file. Suppliers that retry may include it so that redelivered lines can be deduplicated.
LINE_NO = Field("line_no", "bigint")


@dataclass(frozen=True)
class Feed:
    """A type of daily file and the fields loaded from it."""

    stem: str
    fields: tuple[Field, ...]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def line_schema(self) -> str:
        return ", ".join(
            f"{field.column} {field.data_type}" for field in (LINE_NO, *self.fields)
        )

    def file_name(self, day: date) -> str:
        return f"{self.stem}_{day.isoformat()}.csv"

    def date_of(self, path: str) -> date | None:
        """Parse the date from a file name, or return ``None`` if the name is not valid for this feed."""
        match = re.fullmatch(rf"{self.stem}_({ISO_DATE})\.csv", path.rpartition("/")[2])
        try:
            return date.fromisoformat(match.group(1)) if match else None
        except ValueError:
            return None

    def date_of_piece(self, path: str) -> date | None:
        """Parse the drop date from a file's name, falling back to its parent folder's name."""
        return self.date_of(path) or self.date_of(path.rpartition("/")[0])

    def date_in(self, column: str, part_files: bool = False) -> Column:
        """Column version of :meth:`date_of` for object keys. With ``part_files``, also matches paths inside a drop."""
        pattern = (
            rf"/{self.stem}_({ISO_DATE})\.csv{'(?:/[^/]+)?' if part_files else ''}\z"
        )
        return F.expr(
            f"try_cast(nullif(regexp_extract({column}, r'{pattern}', 1), '') AS date)"
        )


# File and header names follow the suppliers' spelling.
CATALOG = Feed(
    "anime",
    (
        Field("anime_id", "bigint"),
        Field("name"),
        Field("genre"),
        Field("type"),
        Field("episodes"),
    ),
)
SYNOPSES = Feed(
    "anime_with_synopsis",
    (Field("MAL_ID", "bigint"), Field("Genres"), Field("sypnopsis")),
)
RATINGS = Feed(
    "ratings",
    (Field("user_id", "bigint"), Field("anime_id", "bigint"), Field("rating", "int")),
)


class Drop(NamedTuple):
    """An input to load: a ratings file, or a catalog snapshot identified by its synopsis file name.

    ``origin`` optionally identifies who requested the load. It is recorded with the load, along with the result of
    :func:`compute_listing_digest`. ``is_supplement`` marks a drop previously loaded with different part files.
    """

    feed: Feed
    day: date
    path: str
    origin: str | None = None
    listing: str | None = None
    is_supplement: bool = False

    @classmethod
    def at(cls, path: str, origin: str | None = None) -> Drop | None:
        """Create a drop from a path, or return ``None`` if it is neither a synopsis file nor a ratings file."""
        for feed in (SYNOPSES, RATINGS):
            if day := feed.date_of(path):
                return cls(feed, day, path, origin)
        return None

    @property
    def name(self) -> str:
        return self.feed.file_name(self.day)

    @property
    def label(self) -> str:
        """The commit label for this drop's load. :meth:`at` can parse the drop name from it."""
        return f"{self.listing}/{self.name}" if self.is_supplement else self.name

    @property
    def is_snapshot(self) -> bool:
        return self.feed == SYNOPSES


def get_sibling_catalog_path(synopsis_path: str) -> str:
    """Return the path of the matching catalog file in the same folder as a synopsis file."""
    folder, separator, name = synopsis_path.rpartition("/")
    return folder + separator + name.replace(SYNOPSES.stem, CATALOG.stem)


def compute_listing_digest(spark: SparkSession, drop: Drop) -> str | None:
    """Hash the names and sizes of a drop's current part files. Return ``None`` if it has none."""
    fs = HadoopFileSystem(spark, drop.path)
    part_entries = []
    for path in filter(
        fs.exists, dict.fromkeys([drop.path, get_sibling_catalog_path(drop.path)])
    ):
        drop_name = path.rpartition("/")[2]
        part_entries += [
            f"{drop_name}/{file.name}/{file.size}"
            for file in fs.data_files(path)
            if file.name != drop_name
        ]
    return (
        sha256("/".join(part_entries).encode()).hexdigest()[:32]
        if part_entries
        else None
    )


def list_drops(spark: SparkSession, folder: str) -> list[Drop]:
    """List the drops in a folder, oldest first, with each day's snapshot before its ratings.

    A snapshot is listed as soon as either of its two files exists.
    """
    fs = HadoopFileSystem(spark, folder)
    if not fs.exists(folder):
        raise MissingDropError(f"{folder} does not exist")
    names = set(fs.names(folder))
    names |= {
        SYNOPSES.file_name(day) for name in names if (day := CATALOG.date_of(name))
    }
    drops = filter(None, (Drop.at(f"{folder}/{name}") for name in names))
    return sorted(drops, key=lambda drop: (drop.day, not drop.is_snapshot))


def read_drops(spark: SparkSession, feed: Feed, paths: Iterable[str]) -> DataFrame:
    """Read drops of one feed by header name into ``file_date``, ``line_no``, the typed fields and ``extra_fields``.

    Other columns are ignored and malformed numbers become null. ``extra_fields`` flags records with more fields than
    the header; their values are unreliable. Records are numbered in file order unless the file provides its own
    ``line_no``. Files with the same header are read in a single scan.
    """
    scans, unnumbered_scans = [], []
    for layout, files in _group_files_by_layout(spark, feed, paths).items():
        (scans if LINE_NO.header in layout.header else unnumbered_scans).append(
            _scan(spark, feed, layout, files)
        )
    if unnumbered_scans:
        scans.append(
            number_records(
                reduce(DataFrame.union, unnumbered_scans), "file_date", "line_no"
            )
        )
    return _union_scans(
        spark, f"file_date date, {feed.line_schema}, extra_fields boolean", scans
    )


def read_part_files(spark: SparkSession, feed: Feed, paths: Iterable[str]) -> DataFrame:
    """Read drops or individual part files like :func:`read_drops`, adding a trailing ``piece`` column.

    Records from a part file without ``line_no`` are numbered per file and have its name in ``piece``, so they do not
    depend on which other part files have arrived. For all other records ``piece`` is null.
    """
    scans = []
    unnumbered_scans = defaultdict(list)
    null_part_name = F.lit(None).cast("string")
    for layout, files in _group_files_by_layout(spark, feed, paths).items():
        if LINE_NO.header in layout.header:
            scans.append(
                _scan(spark, feed, layout, files).withColumn("piece", null_part_name)
            )
            continue
        for is_part in (True, False):
            if file_group := [
                file
                for file in files
                if bool(feed.date_of(file.path.rpartition("/")[0])) == is_part
            ]:
                unnumbered_scans[is_part].append(_scan(spark, feed, layout, file_group))
    for is_part, file_group in unnumbered_scans.items():
        numbered_df = number_records(
            reduce(DataFrame.union, file_group), "file_path", "line_no"
        )
        # A non-nullable name lets Spark prune entire scans from plans that filter for only one kind of record.
        scans.append(
            numbered_df.withColumn(
                "piece",
                F.expr("coalesce(file_name, '')") if is_part else null_part_name,
            )
        )
    return _union_scans(
        spark,
        f"file_date date, {feed.line_schema}, extra_fields boolean, piece string",
        scans,
    )


def write_drops(df: DataFrame, feed: Feed, folder: str) -> dict[date, str]:
    """Write feed rows as one new drop per ``file_date`` in a single pass. Each drop is published atomically."""
    fs = HadoopFileSystem(df.sparkSession, folder)
    staging_path = f"{folder}/_drafts/{uuid.uuid4().hex}"
    output_df = df.selectExpr(
        "file_date",
        *(f"{field.column} AS {field.header}" for field in (LINE_NO, *feed.fields)),
    )
    _create_partitioned_writer(output_df, "file_date").csv(staging_path)
    paths_by_date = {}
    for partition in fs.names(staging_path):
        day = date.fromisoformat(partition.partition("=")[2])
        paths_by_date[day] = f"{folder}/{feed.file_name(day)}"
        fs.publish(f"{staging_path}/{partition}", paths_by_date[day])
    return paths_by_date


def write_empty_drops(
    spark: SparkSession, feed: Feed, folder: str, days: Iterable[date]
) -> None:
    """Write a header-only drop for each day."""
    header = ",".join([LINE_NO.header, *feed.headers])
    for day in days:
        HadoopFileSystem(spark, folder).publish_line(
            f"{folder}/{feed.file_name(day)}", header
        )


def write_dated_csv(df: DataFrame, folder: str, date_column: str = "file_date") -> None:
    """Export CSV partitioned by date, overwriting only the partitions present in ``df``."""
    _create_partitioned_writer(df, date_column).option(
        "partitionOverwriteMode", "dynamic"
    ).mode("overwrite").csv(folder)


def read_dated_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a date-partitioned CSV export. ``schema`` includes the date partition column.

    All strings round-trip unchanged, except that empty strings are read as null.
    """
    return spark.read.csv(
        folder, schema, header=True, escape='"', multiLine=True, lineSep="\n"
    )


def _group_files_by_layout(
    spark: SparkSession, feed: Feed, paths: Iterable[str]
) -> dict[CsvLayout, list[DataFile]]:
    """Group the non-empty files at or in these paths by the layout of their header line."""
    file_entries = []
    for path in paths:
        fs = HadoopFileSystem(spark, path)
        if not fs.exists(path):
            raise MissingDropError(f"{path} does not exist")
        file_entries += [(fs, file) for file in fs.data_files(path)]
    with ThreadPoolExecutor(MAX_CONCURRENT_HEADER_READS) as pool:
        first_lines = list(
            pool.map(lambda entry: entry[0].first_line(entry[1].path), file_entries)
        )
    files_by_layout = defaultdict(list)
    for (_, file), first_line in zip(file_entries, first_lines, strict=True):
        if first_line:
            layout = CsvLayout.of(first_line)
            if missing_columns := [
                name for name in feed.headers if name not in layout.header
            ]:
                raise InvalidDropError(
                    f"{file.path} lacks the columns {missing_columns}"
                )
            files_by_layout[layout].append(file)
    return files_by_layout


def _scan(
    spark: SparkSession, feed: Feed, layout: CsvLayout, files: Sequence[DataFile]
) -> DataFrame:
    def cast_field(field: Field) -> Column:
        raw_col = layout.column(field.header)
        return (
            F.col(raw_col)
            if field.data_type == "string"
            else parse_integer(raw_col, field.data_type)
        ).alias(field.column)

    try:
        records_df = read_records(spark, layout, files)
    except UnclosedQuoteError as exc:
        raise InvalidDropError(str(exc)) from exc
    fields = (
        field for field in (LINE_NO, *feed.fields) if field.header in layout.header
    )
    file_date = feed.date_in("file_path", part_files=True).alias("file_date")
    return records_df.select(
        file_date,
        *map(cast_field, fields),
        "extra_fields",
        "file_name",
        "file_path",
        "part",
    )


def _union_scans(
    spark: SparkSession, schema_ddl: str, scans: Sequence[DataFrame]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    if not scans:
        return small_frame(spark, [], schema)
    return reduce(DataFrame.union, (scan.select(*schema.names) for scan in scans))


def _create_partitioned_writer(df: DataFrame, date_column: str) -> DataFrameWriter:
    return df.write.partitionBy(date_column).options(
        header=True,
        escape='"',
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_PART,
    )
