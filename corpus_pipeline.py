"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the directory of input tables. All stages except
the last preserve their input columns, including any extra ones. Empty input produces empty output. No stage
truncates text, regardless of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.decontamination import drop_contaminated
from tastemill.llm.line_dedup import drop_common_lines
from tastemill.llm.packing import pack_documents
from tastemill.llm.simhash import drop_near_duplicates
from tastemill.llm.tables import TOKENIZER_FILE, read_table, training_labels
from tastemill.llm.tokens import tokenizer_file
from tastemill.llm.toxicity import drop_toxic, fit_toxicity
from tastemill.runtime import get_checkpoint_root, create_scratch_folder, scratch_scope
from tastemill.sources.files import TemporaryFolder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and drop those scoring at or above the threshold.

    Null texts are scored as empty strings, and long texts are scored in full. Duplicate rows get the same result.
    """
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents and recompute ``n_chars``.

    All rows are kept, including those with null text, and long texts are not truncated. Rows with the same id count
    as one document and are treated identically.
    """
    deduped_df = drop_common_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Null and blank texts form a single group.

    Long texts are fingerprinted in full. Duplicate rows collapse to one, and ties on id are broken by text hash.
    """
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null texts are kept, and a match anywhere in a long text counts. Rows are evaluated independently, so duplicates
    get the same result and no tie-breaking is needed.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token ids, checksum and position.

    A null text yields only the end-of-text token. Long texts are split into chunks without dropping tokens. Duplicate
    rows are each packed, and chunks of equal length are ordered by id.
    """
    return pack_documents(docs, tokenizer_file(TOKENIZER_FILE)).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each output to shared storage.

    Once a stage's output is written, its scratch tables and the previous checkpoint are cleaned up.
    """
    docs = read_table(spark, sf_dir, "documents")
    prev_checkpoint = None
    for name, stage in STAGES:
        checkpoint = (
            None
            if name == STAGES[-1][0]
            else TemporaryFolder(spark, get_checkpoint_root(spark))
        )
        path = (
            f"{checkpoint.path if checkpoint else create_scratch_folder(spark)}/{name}"
        )
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        if prev_checkpoint:
            prev_checkpoint.remove()
        docs = spark.read.schema(result.schema).parquet(path)
        prev_checkpoint = checkpoint
    return docs
