"""Licence detection by hashing canonicalised text, modelled on the SPDX matching guidelines.

Canonicalisation normalises case and equivalent spellings, and strips punctuation, list markers, copyright statements,
holder names and articles. Each canonical document is hashed and joined to the digests of known licence texts. Its
lines, paragraphs, paragraph spans and SPDX ids are matched the same way, since a licence is usually only part of a
document. A passage must match in full; there are no partial matches.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate, chain, groupby
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.columns import recode
from tastemill.llm.frames import arrow_batch_udf, text_or_empty
from tastemill.llm.licence_texts import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    LICENCES,
    LONG_TEXTS,
    built_in_texts,
)
from tastemill.runtime import small_frame, store

MOST_BROADCAST_DIGESTS = 200_000
DIGEST_BYTES = 16
PREFIX_BUCKETS = 1 << 16
SIGNATURE_TYPE = "struct<digest: binary, opening: int, length: int>"

# Maps spelling variants to their canonical form. Articles map to the empty string and are dropped.
EQUIVALENT_WORDS = {
    "a": "",
    "acknowledgement": "acknowledgment",
    "an": "",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sub license",
    "sublicense": "sub license",
    "the": "",
    "whilst": "while",
}

# Canonical (prefix, lead-in, suffix) around a copyright holder's name, which varies between copies of a licence.
HOLDER_CONTEXTS = (
    ("neither name of", "", "may be used to endorse"),
    ("software is provided", "by ", "as is"),
    ("in no event shall", "", "be liable"),
)
MAX_HOLDER_WORDS = 24
# Words that signal licence terms or the start of a notice, so are never treated as part of a holder's name.
LICENCE_KEYWORDS = """allowed are available cannot commercial commercially confidential content distributed except
    forbidden granted if is license licence licensed licenced must never no non noncommercial not only permission
    permitted personal prohibited proprietary provided purposes redistribution released restricted shall solely spdx
    subject this unless use used without""".split()
# Abbreviations in names whose trailing full stop is not a sentence boundary.
ABBREVIATIONS = "al co corp dr inc jr llc ltd prof pty sr st univ".split()

_RIGHTS_RESERVED_PHRASE = "all rights reserved"
_TERM = rf"(?:{'|'.join(LICENCE_KEYWORDS)}|{_RIGHTS_RESERVED_PHRASE})\b"
_COPYRIGHT_MARK = re.compile(
    r"[^\w(©]*+(?:(?:copyright|\(c\))[\s:]*+(?=\(c\)|©|\d{4}|[\[<{]y)|©)"
)
_ADDRESS = r"\s*+(?:<[^\s<>]*+>|\(?(?:https?://|www\.|[\w.+-]{1,64}+@)\S++)"
# Matches the years and holder: addresses, initials, non-keywords, and punctuation that does not end a sentence.
_STATEMENT = re.compile(
    rf"(?:{_ADDRESS}|(?:\w|\d{{4}}|{'|'.join(ABBREVIATIONS)})\.|(?!{_TERM})\w++|[.;!](?!\s)|[^\w.;!]){{0,200}}+"
    rf"[.;!]?(?:{_ADDRESS})*+(?:\W*+({_RIGHTS_RESERVED_PHRASE})[.;!]?)?"
)
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_EXPRESSION = re.compile(
    rf"{_SPDX_TAG}[ \t(]*+((?:[\w.+-]++[ )]++(?:and|or|with)[ (]++)*+[\w.+-]++)"
)
_LIST_MARKER = re.compile(r"\W*+(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s")
_WORD = re.compile(r"[^\W_]+")
_TWO_WORDS = re.compile(r"\S* ?\S*")
_HOLDER_CLAUSES = [
    re.compile(
        rf"({prefix}) {lead_in}(?:(?!{_TERM})\S++ ){{0,{MAX_HOLDER_WORDS}}}?({suffix})\b"
    )
    for prefix, lead_in, suffix in HOLDER_CONTEXTS
]


class _SignatureFilter(NamedTuple):
    """Prefix buckets and lengths of known texts, used to prune most paragraph spans before hashing.

    Size is bounded for any catalogue: at most ``PREFIX_BUCKETS`` buckets, and one entry per length up to the maximum.
    """

    openings: frozenset[int]
    lengths: frozenset[int]

    def fitting_runs(self, paragraphs: list[str]) -> Iterator[str]:
        """Yield every span of two or more consecutive paragraphs that could match a known text."""
        text = " ".join(paragraphs)
        offsets = list(
            accumulate((len(paragraph) + 1 for paragraph in paragraphs), initial=0)
        )
        ends = {offset - 1 for offset in offsets}
        for start, first in zip(offsets, paragraphs[:-1]):
            if _prefix_bucket(text, start) in self.openings:
                yield from (
                    text[start : start + n]
                    for n in self.lengths
                    if start + n in ends and n > len(first)
                )


def canonical_lines(text: str) -> list[str]:
    """Normalise each line to lower-case words separated by single spaces.

    A copyright statement is reduced to an empty line or its "all rights reserved". Trailing text starts a new line.
    """
    lines = []
    for line in (
        unicodedata.normalize("NFKC", text)
        .casefold()
        .replace(" & ", " and ")
        .splitlines()
    ):
        start = 0
        while copyright_mark := _COPYRIGHT_MARK.match(line, start):
            statement = _STATEMENT.match(line, copyright_mark.end())
            lines.append(statement[1] or "")
            start = statement.end()
        list_marker = _LIST_MARKER.match(line, start)
        words = _WORD.findall(line, list_marker.end() if list_marker else start)
        if words or not start:
            lines.append(
                " ".join(filter(None, map(EQUIVALENT_WORDS.get, words, words)))
            )
    return lines


def text_signature(text: str) -> tuple[str, int, str]:
    """Return the first two words, length and digest of the canonical text, which is all a scan needs."""
    canonical_text = _strip_copyright_holders(
        _join_canonical_lines(canonical_lines(text))
    )
    return (
        _TWO_WORDS.match(canonical_text)[0],
        len(canonical_text),
        _digest(canonical_text).hex(),
    )


def known_licences(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Load ``(licence, category, text)`` for the built-in licences and any ``<SPDX id>.txt`` files in ``folder``.

    Long built-in licences have a precomputed signature in ``digested`` and a null text.
    """
    rows = [(*entry, None) for entry in built_in_texts()]
    rows += [
        (licence, LICENCES[licence][0], None, _encode_signature(*signature))
        for licence, *signature in LONG_TEXTS
    ]
    built_in_df = small_frame(
        spark,
        rows,
        f"licence string, category string, text string, digested {SIGNATURE_TYPE}",
    )
    if folder is None:
        return built_in_df
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    custom_df = files_df.select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias("licence"), "value"
    )
    category = recode(
        "licence", {licence: metadata[0] for licence, metadata in LICENCES.items()}
    )
    return built_in_df.union(
        custom_df.select(
            "licence", F.coalesce(category, F.lit("unclassified")), "value", F.lit(None)
        )
    )


def scan_licences(
    docs: DataFrame,
    known: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``canonical_digest`` and matches against :func:`known_licences`.

    * ``licence``: the licence matching the full text, or null. Ties resolve to the first by name.
    * ``licences``: sorted licences matching the full text or any complete line, paragraph, paragraph span or SPDX id.
    * ``category``: the strictest matched category, or null. "All rights reserved" counts only as the sole match.

    Null and empty texts match nothing, and known texts without words are ignored. Null ids are passed through. Rows
    are deduplicated by id and canonical text.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    known = known_licences(spark) if known is None else known
    strictness = F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
    signature = arrow_batch_udf(spark, _known_licence_signatures, SIGNATURE_TYPE)(
        text_or_empty("text")
    )
    entries_df = known.select(
        (
            F.coalesce("digested", signature)
            if "digested" in known.columns
            else signature
        ).alias("text"),
        "licence",
        F.when(strictness > 0, strictness)
        .otherwise(CATEGORIES.index("unclassified") + 1)
        .alias("strictness"),
    )
    entries_df = entries_df.select("text.*", "licence", "strictness").distinct()
    catalogue_df, metrics = store(
        entries_df, openings=F.collect_set("opening"), lengths=F.collect_set("length")
    )
    signature_filter = _SignatureFilter(
        frozenset(metrics["openings"]), frozenset(metrics["lengths"])
    )
    catalogue_df = (
        F.broadcast(catalogue_df)
        if metrics["n_rows"] <= MOST_BROADCAST_DIGESTS
        else catalogue_df.hint("shuffle_hash")
    )

    hashed_df = docs.select(
        F.col(id_column).alias("id"),
        _passage_digests_column(spark, text_column, signature_filter).alias("digests"),
    )
    passages_df = hashed_df.select(
        "id", F.get("digests", 0).alias("whole"), "digests"
    ).select("id", "whole", F.explode_outer("digests").alias("digest"))
    matches_df = passages_df.join(catalogue_df, "digest", "left").filter(
        "digest <=> whole OR licence IS NOT NULL"
    )
    max_grant_strictness = F.max(
        F.when(F.col("licence") != ALL_RIGHTS_RESERVED, F.col("strictness"))
    )
    results_df = matches_df.groupBy("id", "whole").agg(
        F.expr("min(IF(digest = whole, licence, NULL)) AS entire"),
        F.sort_array(F.collect_set("licence")).alias("licences"),
        F.get(
            F.lit(list(CATEGORIES)),
            F.coalesce(max_grant_strictness, F.max("strictness")).cast("int") - 1,
        ).alias("category"),
    )
    return results_df.select(
        F.col("id").alias(id_column),
        F.lower(F.hex("whole")).alias("canonical_digest"),
        F.col("entire").alias("licence"),
        "licences",
        "category",
    )


def _passage_digests_column(
    spark: SparkSession, text_column: str, outlines: _SignatureFilter
) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_passage_digests(text, outlines) for text in texts.to_pylist()),
            pa.list_(pa.binary()),
        )

    return arrow_batch_udf(spark, hash_batch, "array<binary>")(
        text_or_empty(text_column)
    )


def _known_licence_signatures(texts: pa.Array) -> pa.Array:
    signature_type = pa.struct(
        {"digest": pa.binary(), "opening": pa.int32(), "length": pa.int32()}
    )
    return pa.array(
        [_encode_signature(*text_signature(text)) for text in texts.to_pylist()],
        signature_type,
    )


def _encode_signature(
    prefix: str, length: int, digest: str
) -> tuple[bytes | None, int, int]:
    return bytes.fromhex(digest) if length else None, _prefix_bucket(prefix, 0), length


def _passage_digests(text: str, outlines: _SignatureFilter) -> list[bytes]:
    """Return distinct passage digests, starting with the full canonical text. Empty if the text has no words."""
    lines = canonical_lines(text)
    full_text, paragraphs = _join_canonical_lines(lines), [
        _join_canonical_lines(list(group))
        for non_empty, group in groupby(lines, bool)
        if non_empty
    ]
    if (stripped := _strip_copyright_holders(full_text)) != full_text:
        full_text, paragraphs, lines = (
            stripped,
            list(map(_strip_copyright_holders, paragraphs)),
            map(_strip_copyright_holders, lines),
        )
    passages = dict.fromkeys(
        filter(None, [full_text, *paragraphs, *lines, *_spdx_tags(text)])
    )
    candidate_spans = outlines.fitting_runs(
        [paragraph for paragraph in paragraphs if paragraph != _RIGHTS_RESERVED_PHRASE]
    )
    return list(dict.fromkeys(map(_digest, chain(passages, candidate_spans))))


def _spdx_tags(text: str) -> Iterator[str]:
    """Yield a canonical single-licence tag for each id in the text's SPDX expressions."""
    for expression in _SPDX_EXPRESSION.findall(text.lower()):
        for licence in re.findall(r"[\w.+-]+", expression)[::2]:
            yield from canonical_lines(f"{_SPDX_TAG} {licence}")


def _join_canonical_lines(lines: list[str]) -> str:
    """Join non-empty lines, dropping "all rights reserved" as part of the copyright notice unless it is all there is."""
    return " ".join(
        line for line in lines if line and line != _RIGHTS_RESERVED_PHRASE
    ) or max(lines, default="")


def _strip_copyright_holders(passage: str) -> str:
    for pattern in _HOLDER_CLAUSES:
        passage = pattern.sub(r"\1 \2", passage)
    return passage


def _prefix_bucket(text: str, start: int) -> int:
    return crc32(_TWO_WORDS.match(text, start)[0].encode()) % PREFIX_BUCKETS


def _digest(passage: str) -> bytes:
    return blake2b(passage.encode(), digest_size=DIGEST_BYTES).digest()
