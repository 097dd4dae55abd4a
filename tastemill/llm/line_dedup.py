"""Removing lines that many documents share, such as notices and menus. Only built-in functions are used.

Lines travel as 16-byte hashes with their positions. The texts are shuffled at most once, to meet the positions to
drop, and a line that is in a third of all documents meets only partial aggregates and a join that can be split.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.frames import unique_column_name, row_key
from tastemill.operators.skew import lookup
from tastemill.runtime import materialize

MIN_DOCUMENTS = 3
MIN_CHARACTERS = 20
WHITE_SPACE = " \t\n\v\f\r"


def dedup_lines(
    docs: DataFrame,
    least_documents: int = MIN_DOCUMENTS,
    least_characters: int = MIN_CHARACTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row: its id, ``n_lines`` before, ``n_dropped``, and the other lines in their order as the text.

    Lines are compared without outer ASCII white space and with A-Z lower-cased. One of at least ``least_characters``
    that is in at least ``least_documents`` documents is dropped from all of them but the one with the largest id.
    A null or empty text is one empty line, and stays null or empty. Rows with the same id count as one document and
    each get their result. Rows with a null id are not counted, and lose the lines that other documents make common.
    Texts of any length are read whole, other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    marked = _with_drop_positions(
        rows, least_documents, least_characters, "id", "text", "drops"
    )
    return marked.select(
        F.col("id").alias(id_column),
        F.coalesce(F.array_size(F.split("text", "\n")), F.lit(1))
        .cast("bigint")
        .alias("n_lines"),
        F.coalesce(F.array_size("drops"), F.lit(0)).cast("bigint").alias("n_dropped"),
        _remove_lines("text", "drops").alias(text_column),
    )


def drop_common_lines(
    docs: DataFrame,
    least_documents: int = MIN_DOCUMENTS,
    least_characters: int = MIN_CHARACTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """All rows with all their columns, and with the texts that :func:`dedup_lines` leaves, even if they are empty."""
    drops = unique_column_name(docs, "drops")
    marked = _with_drop_positions(
        docs, least_documents, least_characters, id_column, text_column, drops
    )
    return marked.withColumn(text_column, _remove_lines(text_column, drops)).drop(drops)


def _with_drop_positions(
    docs: DataFrame,
    least_documents: int,
    least_characters: int,
    id_column: str,
    text_column: str,
    name: str,
) -> DataFrame:
    """Add the positions of the lines to drop, or null where there are none."""
    key = unique_column_name(docs, "key")
    keyed = docs.withColumn(key, row_key(id_column, text_column))
    digest = F.unhex(F.md5(F.translate("line", ascii_uppercase, ascii_lowercase)))
    lines = materialize(
        keyed.select(
            key, F.posexplode(F.split(text_column, "\n")).alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= least_characters)
        .select(key, "position", digest.alias("digest"))
    )
    holder = F.col(f"{key}.id")
    holders = lines.groupBy("digest").agg(
        F.count_distinct(holder).alias("n"), F.max(holder).alias("keeper")
    )
    common = materialize(holders.filter(F.col("n") >= least_documents).drop("n"))
    dropped = lookup(lines, common, "digest").filter(
        ~holder.eqNullSafe(F.col("keeper"))
    )
    positions = materialize(
        dropped.groupBy(key).agg(F.collect_set("position").alias(name))
    )
    return lookup(keyed, positions, key, "left").drop(key)


def _remove_lines(text_column: str, drops: str) -> Column:
    """Reassemble a text from its other lines, in time linear in its length."""

    def rejoined(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drops)
        return F.array_join(F.transform(kept, lambda position: lines[position]), "\n")

    # Passing the lines through a lambda splits the text once instead of once per position.
    reassembled = F.transform(F.array(F.split(text_column, "\n")), rejoined)[0]
    return F.when(F.col(drops).isNull(), F.col(text_column)).otherwise(reassembled)
