"""Queries that run each corpus operator with production settings, given a Spark session and a table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.decontamination import benchmark_overlaps
from tastemill.llm.html_extraction import extract_main_text, fit_token_weights
from tastemill.llm.licences import scan_licences
from tastemill.llm.line_dedup import dedup_lines
from tastemill.llm.packing import chunk_documents, assign_sequences
from tastemill.llm.quality_classifier import classify_quality
from tastemill.llm.quality_rules import evaluate_quality
from tastemill.llm.sharding import shard_documents
from tastemill.llm.simhash import near_duplicate_groups
from tastemill.llm.tables import TOKENIZER_FILE, held_out, read_table, training_labels
from tastemill.llm.tokens import tokenizer_file
from tastemill.llm.toxicity import fit_toxicity, score_toxicity
from tastemill.llm.url_filter import classify_urls, url_rules

N_SHARDS = 16

# Crawl policy: each rule is a host followed by a path prefix.
ALLOWED_URLS = ["com/", "www.example.com/en/"]
BLOCKED_URLS = ["example.com/en/", "net/es/", "net/fr/"]


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: matched word count, a hash of the matched item ids, and match spans."""
    overlaps = benchmark_overlaps(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return overlaps.withColumn(
        "items", F.sort_array(F.array_distinct("matches.item_id"))
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(array_max(matches.length), 0) AS longest_match",
        "spans",
        "matches",
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign document chunks to 2,048-token sequences, replacing each chunk's token ids with a checksum."""
    chunks = chunk_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_file(TOKENIZER_FILE)
    )
    checksummed = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return assign_sequences(checksummed, ties=["doc_id", "piece"])


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document quality. Documents have no URL, so ``source`` is used as the host and ``lang`` as the path."""
    levels = {"host": F.col("source"), "path": F.col("lang")}
    scored = classify_quality(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir), levels
    )
    return scored.withColumn("held_out", held_out())


def histogram_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 size-balanced shards. ``grown_shard`` is null, as adding a shard would move them all."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    return shard_documents(docs, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, language reference distances, and ``kept`` flag."""
    return evaluate_quality(read_table(spark, sf_dir, "documents"))


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences each document matches or references, and their most restrictive category."""
    return scan_licences(read_table(spark, sf_dir, "documents"))


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text using token weights learned from pages with article markup."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = extract_main_text(pages, fit_token_weights(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a hash of the remaining text."""
    deduplicated = dedup_lines(read_table(spark, sf_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching rule, falling back to models trained on the rule verdicts."""
    return classify_urls(
        read_table(spark, sf_dir, "pages"), url_rules(spark, ALLOWED_URLS, BLOCKED_URLS)
    )
