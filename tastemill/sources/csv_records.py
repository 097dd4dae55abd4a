"""Parse inconsistently formatted CSV files with Spark's CSV reader.

Records end at an unquoted LF, and a CR just before it is part of the line ending. A file may therefore mix LF and CRLF
line endings, while quoted content is preserved. A bare CR is the record separator only if the file's header ends
in one.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.operators.skew import lookup
from tastemill.runtime import materialize
from tastemill.sources.files import DataFile
from tastemill.sources.large_csv import (
    ENDS_INSIDE_QUOTES,
    cut_at_records,
    ends_inside_quotes,
)

# Matches a field and its trailing comma. Possessive quantifiers keep matching linear and avoid stack overflows.
CSV_FIELD = r'((?:"[^"]*+")++(?=,)|[^,]*+),'

# Spark cannot split files in multiLine mode, so larger files that contain multiline records are pre-split.
LARGEST_UNCUT_FILE = 128 << 20

_PART_COLUMNS = ["file_path", "part"]


class UnclosedQuoteError(ValueError):
    """Raised when a file ends inside a quoted field, which would consume all records after the opening quote."""


class CsvLayout(NamedTuple):
    """A CSV file's header names and record separator."""

    header: tuple[str, ...]
    line_end: str

    @classmethod
    def of(cls, first_line: str) -> CsvLayout:
        names = next(csv.reader([first_line.rstrip("\r\n")]))
        return cls(tuple(names), "\r" if first_line.endswith("\r") else "\n")

    def column(self, name: str) -> str:
        """Return the :func:`read_records` output column for a header name."""
        return f"field_{self.header.index(name)}"


def read_records(
    spark: SparkSession, layout: CsvLayout, files: Sequence[DataFile]
) -> DataFrame:
    """Read records as string fields, with an ``extra_fields`` flag, ``file_path``, ``file_name`` and ``part``.

    Blank lines are skipped and short records are padded with nulls. A pre-scan of the lines containing quotes
    determines how each file is parsed. Raises :class:`UnclosedQuoteError` if a file ends inside a quoted field.
    """
    edge_cases = _detect_csv_edge_cases(spark, files, layout.line_end)
    paths_by_mode = defaultdict(list)
    scans = []
    for file in files:
        needs_split, has_quoted_cr, has_odd_quotes = edge_cases.get(
            file.uri, (False, False, False)
        )
        if has_odd_quotes and ends_inside_quotes(spark, file.path, layout.line_end):
            raise UnclosedQuoteError(f"{file.path} ends inside quotes")
        if needs_split:
            origin = [F.lit(file.name), F.lit(file.uri), F.col("part").cast("bigint")]
            scans.append(
                _parse(
                    spark,
                    layout,
                    [cut_at_records(spark, file.path)],
                    origin,
                    True,
                    has_quoted_cr,
                )
            )
        else:
            paths_by_mode[file.size <= LARGEST_UNCUT_FILE, has_quoted_cr].append(
                file.path
            )
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    origin = [
        file_name,
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
    ]
    return reduce(
        DataFrame.union,
        scans
        + [
            _parse(spark, layout, paths, origin, *mode)
            for mode, paths in paths_by_mode.items()
        ],
    )


def number_records(records: DataFrame, group_column: str, name: str) -> DataFrame:
    """Number newly read records from 1 within each group, ordered by file path and then position in the file.

    Each part is read sequentially by one task, so row numbers are derived from per-part row counts without sorting
    the records.
    """
    indexed_df = materialize(
        records.withColumn("read_order", F.monotonically_increasing_id())
    )
    by_part = indexed_df.groupBy(F.col(group_column).alias("whole"), *_PART_COLUMNS)
    part_stats = by_part.agg(F.expr("max(read_order) AS last"), F.expr("count(*) AS n"))
    offset = F.sum("n").over(
        Window.partitionBy("whole").orderBy(*_PART_COLUMNS)
    ) - F.col("last")
    joined_df = lookup(
        indexed_df,
        materialize(part_stats.select(*_PART_COLUMNS, offset.alias("shift"))),
        _PART_COLUMNS,
    )
    return joined_df.withColumn(name, F.expr("read_order + shift")).drop(
        "read_order", "shift"
    )


def _detect_csv_edge_cases(
    spark: SparkSession, files: Sequence[DataFile], line_end: str
) -> dict[str, list[bool]]:
    """Return flags by file URI: large with multiline records, quoted last field ending in CR, odd quote count."""
    lines = spark.read.text([file.path for file in files], lineSep=line_end).filter(
        F.col("value").contains('"')
    )
    line_flags = lines.select(
        "_metadata.file_path",
        (
            (F.col("_metadata.file_size") > LARGEST_UNCUT_FILE)
            & F.col("value").rlike(ENDS_INSIDE_QUOTES)
        ).alias("open"),
        (F.col("value").endswith('\r"') | F.col("value").endswith('\r"\r')).alias(
            "quoted_cr"
        ),
        F.expr(
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd"""
        ),
    )
    flagged_by_file = line_flags.filter("open OR quoted_cr OR odd = 1").groupBy(
        "file_path"
    )
    file_flags = flagged_by_file.agg(
        F.max("open"), F.max("quoted_cr"), F.bit_xor("odd") == 1
    )
    return {uri: flags for uri, *flags in file_flags.collect()}


def _parse(
    spark: SparkSession,
    layout: CsvLayout,
    paths: list[str],
    origin: Sequence[Column],
    multi_line: bool,
    verbatim: bool,
) -> DataFrame:
    n_headers = len(layout.header)
    # Spark returns a record's raw text only when its field count differs from the schema, and doing so is slow.
    # With ``verbatim``, an extra schema field forces that mismatch for well-formed records too.
    columns = [*(f"field_{i}" for i in range(n_headers + verbatim)), "record"]
    reader = spark.read.options(
        header=True, escape='"', columnPruning=False, columnNameOfCorruptRecord="record"
    )
    reader = reader.schema(", ".join(f"{name} string" for name in columns))
    parsed_df = reader.csv(paths, multiLine=multi_line, lineSep=layout.line_end).select(
        *columns, *origin
    )
    records = parsed_df.toDF(*columns, "file_name", *_PART_COLUMNS).withColumn(
        "record", F.btrim("record", F.lit("\r\n"))
    )
    field_count = F.regexp_count(F.concat("record", F.lit(",")), F.lit(CSV_FIELD))
    records = records.withColumn(
        "n_fields", F.coalesce(field_count, F.lit(n_headers + verbatim))
    ).filter("NOT record <=> ''")
    extra_fields = F.expr(f"n_fields > {n_headers} AS extra_fields")
    return records.select(
        *map(_strip_trailing_cr, range(n_headers)),
        extra_fields,
        "file_name",
        *_PART_COLUMNS,
    )


def _strip_trailing_cr(at: int) -> Column:
    """Strip the CR of a CRLF line ending, which the reader leaves in a record's last field if it is unquoted."""
    field = f"field_{at}"
    is_unquoted = (
        rf"endswith(concat(',', record, '\r'), concat(',', {field})) IS NOT FALSE"
    )
    has_line_end = rf"n_fields = {at + 1} AND endswith({field}, '\r') AND {is_unquoted}"
    return F.expr(
        f"IF({has_line_end}, nullif(left({field}, length({field}) - 1), ''), {field}) AS {field}"
    )
