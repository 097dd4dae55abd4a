"""Split a large CSV file at record boundaries so that it can be parsed in parallel.

Spark reads a multiline CSV file in a single task, because a block in the middle of the file may start inside a
quoted field. This module summarizes every block for both cases in parallel, then folds the summaries in file order to
resolve each block's initial quote state. Continuation lines are moved to the part where their record starts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.skew import lookup
from tastemill.runtime import get_parallelism, create_scratch_folder, small_frame
from tastemill.sources.files import HadoopFileSystem

# Matches complete fields followed by an unclosed quote. A quote only opens a quoted field at the start of the field.
ENDS_INSIDE_QUOTES = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'


def cut_at_records(spark: SparkSession, path: str) -> str:
    """Split a CSV file with a header into a scratch folder, writing one file of complete records per block.

    Each file is compressed, starts with the header and is stored under ``part=N``, with N increasing in file order.
    Records are unchanged. Each task writes the lines it reads; only continuations of records that span blocks are
    sent between tasks.
    """
    header = HadoopFileSystem(spark, path).first_line(path)
    folder = f"{create_scratch_folder(spark)}/parts"
    line_sep = "\r" if header.endswith("\r") else "\n"
    session = _create_fixed_split_session(spark)
    lines_df = _read_numbered_lines(session, path, line_sep)
    summaries = sorted(_summarize_blocks(lines_df).collect())
    schema = "block bigint, first_own bigint, last_line bigint, earlier_part bigint"
    blocks_df = F.broadcast(
        small_frame(session, _resolve_block_boundaries(summaries), schema)
    )

    continuation_lines_df = lookup(
        lines_df, blocks_df.filter("earlier_part IS NOT NULL"), "block"
    ).filter("line < first_own")
    sorted_lines = F.expr(
        "sort_array(collect_list(struct(block, line, value))).value AS rest"
    )
    continuations_df = F.broadcast(
        continuation_lines_df.groupBy("earlier_part")
        .agg(sorted_lines)
        .toDF("block", "rest")
    )
    part_lines_df = lookup(
        lookup(lines_df, blocks_df, "block").filter("line >= first_own"),
        continuations_df,
        "block",
        "left",
    )
    header_prefix = F.when(
        F.expr("block > 0 AND line = first_own"), F.lit(header.removesuffix(line_sep))
    )
    text = F.concat_ws(
        line_sep, header_prefix, "value", F.expr("IF(line = last_line, rest, NULL)")
    )
    parts_df = part_lines_df.select(
        F.col("block").alias("part"), "line", text.alias("value")
    ).sortWithinPartitions("part", "line")
    parts_df.drop("line").write.partitionBy("part").text(
        folder, compression="snappy", lineSep=line_sep
    )
    return folder


def ends_inside_quotes(spark: SparkSession, path: str, line_sep: str) -> bool:
    """Return whether the file ends inside an unclosed quoted field."""
    in_quotes = False
    for block in sorted(
        _summarize_blocks(_read_numbered_lines(spark, path, line_sep)).collect()
    ):
        in_quotes = (
            in_quotes if block.settled is None else block.settled
        ) != block.flipped
    return in_quotes


def _create_fixed_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config whose file splits stay the same across scans, even if the cluster resizes."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (
        {"spark.sql.files.minPartitionNum": str(get_parallelism(spark))}
        | spark.conf.getAll
    ).items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def _read_numbered_lines(spark: SparkSession, path: str, line_sep: str) -> DataFrame:
    select_exprs = [
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value",
    ]
    return spark.read.text(path, lineSep=line_sep).selectExpr(*select_exprs)


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """One row per block, which says what its lines do to the state of being inside quotes.

    A line keeps that state, flips it, or settles it whatever it was. The block ends in the state that its last
    settling line ``settled``, or else in the one it began in, or in the opposite of that if it is ``flipped``.
    If it begins inside quotes, ``closing_line`` finishes that record.
    """
    transitions_df = lines_df.select(
        "block",
        "line",
        F.col("value").rlike(ENDS_INSIDE_QUOTES).alias("from_outside"),
        F.concat(F.lit('"'), "value").rlike(ENDS_INSIDE_QUOTES).alias("from_inside"),
    )
    blocks_df = transitions_df.groupBy("block").agg(
        F.expr("min(line) AS first_line"),
        F.expr("max(line) AS last_line"),
        F.expr("min(line) FILTER (WHERE NOT from_inside) AS closing_line"),
        F.expr("max(line) FILTER (WHERE from_outside = from_inside) AS settling_line"),
        F.expr(
            "max_by(from_inside, line) FILTER (WHERE from_outside = from_inside) AS settled"
        ),
        F.expr(
            "collect_list(line) FILTER (WHERE from_outside AND NOT from_inside) AS flips"
        ),
    )
    flipped_expr = "size(filter(flips, line -> line > coalesce(settling_line, -1))) % 2 = 1 AS flipped"
    return blocks_df.selectExpr(
        "block", "first_line", "last_line", "closing_line", "settled", flipped_expr
    )


def _resolve_block_boundaries(
    summaries: Iterable[Row],
) -> Iterator[tuple[int, int, int, int | None]]:
    """Yield each block, the first and last line of its part, and the part that receives any leading continuation lines."""
    in_quotes, part = False, 0
    for block, first_line, last_line, closing_line, forced_state, flipped in summaries:
        part_start = (
            (last_line if closing_line is None else closing_line) + 1
            if in_quotes
            else first_line
        )
        yield block, part_start, last_line, part if in_quotes else None
        in_quotes = (in_quotes if forced_state is None else forced_state) != flipped
        part = block if part_start <= last_line else part
