"""Readers for archived drops: many small CSV files, stored as one ``(object_key, body)`` row per file.

Each file has its own header and column order, which Spark's CSV source cannot handle in a single scan.
Records and fields are instead split with regular expressions and resolved by header name, without a
shuffle. Bodies follow RFC 4180, with LF or CRLF line endings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.cleaning import null_if_missing, parse_integer
from tastemill.functions.columns import with_optimizer_barrier
from tastemill.operators.ranking import get_latest_per_key
from tastemill.operators.skew import lookup
from tastemill.sources.csv_records import CSV_FIELD
from tastemill.sources.drops import CATALOG, RATINGS, SYNOPSES, Feed

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|"|\r(?!\n))++'

_CATALOG_KEY = (
    f"replace(object_key, '{SYNOPSES.stem}', '{CATALOG.stem}') AS catalog_key"
)
_REQUIRED_PAIRING_COLUMNS = ("anime_id", "name")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV file under a folder as an ``(object_key, body)`` row."""
    bodies = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return bodies.selectExpr("_metadata.file_path AS object_key", "value AS body")


def scan_catalog(
    files: DataFrame, required_columns: Sequence[str] = tuple(CATALOG.headers)
) -> DataFrame:
    """Parse all catalog files, dropping records with more fields than their header."""
    records = (
        _parse_records(files, CATALOG, required_columns)
        .filter("NOT overlong")
        .drop("overlong")
    )
    return records.withColumn("anime_id", _parse_title_id("anime_id"))


def scan_ratings(files: DataFrame) -> DataFrame:
    """Parse all ratings files into typed records with a ``status`` of ok, bad_number or extra_fields."""
    columns = [field.column for field in RATINGS.fields]
    typed_columns = {
        f"{field.column}_number": parse_integer(field.column, field.data_type)
        for field in RATINGS.fields
    }
    malformed = " OR ".join(
        f"({name} IS NOT NULL AND {name}_number IS NULL)" for name in columns
    )
    return (
        _parse_records(files, RATINGS, RATINGS.headers)
        .withColumns(typed_columns)
        .selectExpr(
            "object_key",
            "record_no",
            "file_date",
            *(f"IF(overlong, NULL, {name}_number) AS {name}" for name in columns),
            f"CASE WHEN overlong THEN 'extra_fields' WHEN {malformed} THEN 'bad_number' ELSE 'ok' END AS status",
        )
    )


def scan_paired(files: DataFrame) -> DataFrame:
    """Left join each title to its last synopsis record, for catalog files that have a usable synopsis file."""
    join_keys = ["catalog_key", "anime_id"]
    paired_keys = (
        _parse_headers(files, SYNOPSES, SYNOPSES.headers)
        .filter("usable")
        .selectExpr(_CATALOG_KEY)
    )
    titles = scan_catalog(files, _REQUIRED_PAIRING_COLUMNS).withColumnRenamed(
        "object_key", "catalog_key"
    )
    synopses = (
        _parse_records(files, SYNOPSES, SYNOPSES.headers)
        .withColumn("anime_id", _parse_title_id("mal_id"))
        .filter("NOT overlong AND anime_id IS NOT NULL")
        .selectExpr(
            _CATALOG_KEY,
            "anime_id",
            "record_no AS synopsis_no",
            "genres",
            "sypnopsis AS synopsis",
        )
    )
    titles = lookup(titles, paired_keys, "catalog_key", "left_semi")
    return lookup(
        titles,
        get_latest_per_key(synopses, join_keys, "synopsis_no"),
        join_keys,
        "left",
    ).selectExpr(
        "catalog_key",
        "record_no",
        "anime_id",
        "name",
        "synopsis_no IS NOT NULL AS matched",
        "genres",
        "synopsis",
    )


def find_unusable_files(files: DataFrame, feed: Feed) -> DataFrame:
    """``(object_key, record_no, reason)`` for each file of a feed that scans skip whole."""
    skipped_files = _parse_headers(files, feed, feed.headers).filter("NOT usable")
    return _build_file_errors(
        skipped_files, "IF(header = array(''), 'empty_file', 'missing_column')"
    )


def find_extra_field_records(files: DataFrame, feed: Feed) -> DataFrame:
    """``(object_key, record_no, reason)`` for each record with more fields than its header."""
    invalid_records = _split_records(files, feed, feed.headers).filter(
        "size(fields) > size(header)"
    )
    return invalid_records.selectExpr(
        "object_key", "record_no", "'extra_fields' AS reason"
    )


def find_unpaired_files(files: DataFrame) -> DataFrame:
    """``(object_key, record_no, reason)`` for each synopsis file whose catalog file is missing or unusable."""
    synopses = files.filter(SYNOPSES.date_in("object_key").isNotNull()).selectExpr(
        "object_key", _CATALOG_KEY
    )
    catalogs = _parse_headers(files, CATALOG, _REQUIRED_PAIRING_COLUMNS).selectExpr(
        "object_key AS catalog_key", "usable"
    )
    unpaired_files = synopses.join(catalogs, "catalog_key", "left").filter(
        "usable IS NOT TRUE"
    )
    return _build_file_errors(
        unpaired_files, "IF(usable IS NULL, 'missing_sibling', 'unusable_sibling')"
    )


def find_scan_errors(files: DataFrame) -> DataFrame:
    """``(object_key, record_no, reason)`` for everything that the scans skip. A whole file has no ``record_no``."""
    error_dfs = [find_unpaired_files(files)]
    for feed in (CATALOG, SYNOPSES, RATINGS):
        error_dfs += [
            find_unusable_files(files, feed),
            find_extra_field_records(files, feed),
        ]
    return reduce(DataFrame.union, error_dfs)


def _parse_headers(
    files: DataFrame, feed: Feed, required_columns: Sequence[str]
) -> DataFrame:
    """Parse each feed file's ``header``, adding required column positions (``places``) and whether all are present."""
    first_record = f"regexp_extract(body, r'{_RECORD_PATTERN}', 0)"
    positions = f"transform(array({', '.join(map(repr, required_columns))}), name -> int(array_position(header, name)))"
    return (
        files.withColumn("file_date", feed.date_in("object_key"))
        .filter("file_date IS NOT NULL")
        .withColumn(
            "body", F.expr(r"IF(startswith(body, '\uFEFF'), substring(body, 2), body)")
        )
        .withColumn(
            "header",
            with_optimizer_barrier(
                F.expr(f"transform({_fields(first_record)}, f -> {_unquote_sql('f')})")
            ),
        )
        .selectExpr("*", f"{positions} AS places")
        .selectExpr("*", "array_min(places) > 0 AS usable")
    )


def _split_records(
    files: DataFrame, feed: Feed, required_columns: Sequence[str]
) -> DataFrame:
    """Explode the usable files into one row per data record, with its raw ``fields``."""
    explode_expr = f"posexplode(regexp_extract_all(body, r'{_RECORD_PATTERN}', 0)) AS (record_no, record)"
    return (
        _parse_headers(files, feed, required_columns)
        .filter("usable")
        .selectExpr("object_key", "file_date", "header", "places", explode_expr)
        .filter("record_no > 0")
        .withColumn("fields", with_optimizer_barrier(F.expr(_fields("record"))))
    )


def _parse_records(
    files: DataFrame, feed: Feed, required_columns: Sequence[str]
) -> DataFrame:
    """Extract each record's required fields as string columns with lowercase names, setting missing values to null."""
    columns = [name.lower() for name in required_columns]
    field_exprs = (
        f"{_unquote_sql(f'get(fields, places[{i}] - 1)')} AS {name}"
        for i, name in enumerate(columns)
    )
    return (
        _split_records(files, feed, required_columns)
        .selectExpr(
            "object_key",
            "record_no",
            "file_date",
            "size(fields) > size(header) AS overlong",
            *field_exprs,
        )
        .withColumns({name: null_if_missing(name) for name in columns})
    )


def _fields(record: str) -> str:
    return f"regexp_extract_all(concat({record}, ','), r'{CSV_FIELD}', 1)"


def _unquote_sql(field: str) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def _parse_title_id(column: str) -> Column:
    return parse_integer(column, "bigint", signed=False, point_zero=False)


def _build_file_errors(files: DataFrame, reason: str) -> DataFrame:
    return files.selectExpr(
        "object_key", "CAST(NULL AS int) AS record_no", f"{reason} AS reason"
    )
