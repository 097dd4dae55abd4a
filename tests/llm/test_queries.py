"""End-to-end tests of the built-in corpus queries on full tables, using the production Spark session config."""

import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tastemill.llm import queries, queries_sql
from tastemill.llm.tables import TOKENIZER_FILE
from tastemill.llm.tokens import tokenizer_file
from tastemill.sources.tables import table_path
from tests.llm.test_simhash import ALL_BITS, fingerprint
from tests.support import (
    assert_no_rows,
    assert_same_rows,
    assert_same_table,
    data_folder,
    fetch_one,
)

PER_DOCUMENT_QUERIES = [
    queries.simhash_near_dedup,
    queries.benchmark_decontamination,
    queries.quality_classifier,
    queries.histogram_sharding,
    queries.quality_rules,
    queries.licence_scan,
    queries.toxicity,
    queries.line_dedup,
]


@pytest.fixture(scope="module")
def db(spark):
    """Yield a DuckDB connection with the input tables, and each query's result registered under the query name."""
    data_dir = data_folder("sf0.01")
    session = spark.newSession()
    all_queries = [
        *PER_DOCUMENT_QUERIES,
        queries.best_fit_packing,
        queries.html_extraction,
        queries.url_filter,
    ]
    with ThreadPoolExecutor(len(all_queries)) as pool:
        results = list(
            pool.map(lambda query: query(session, data_dir).toArrow(), all_queries)
        )
    with duckdb.connect() as conn:
        for name in ("documents", "labels", "benchmark", "pages"):
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        for query, result in zip(all_queries, results):
            conn.register(query.__name__, result)
        yield conn


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_document(db, query):
    assert_same_rows(
        db, f"SELECT doc_id FROM {query.__name__}", "SELECT doc_id FROM documents"
    )


def test_line_dedup_matches_reference_sql(db):
    expected = db.sql(queries_sql.DEDUPLICATED_LINES).to_arrow_table()
    assert_same_table(db.sql("FROM line_dedup").to_arrow_table(), expected)


def test_quality_counts_match_reference_sql_and_verdicts_agree_with_labels(db):
    expected = db.sql(queries_sql.BASE_QUALITY_COUNTS).to_arrow_table()
    assert_same_table(
        db.sql("FROM quality_rules").to_arrow_table().select(expected.column_names),
        expected,
    )
    keep_rate_sql = "SELECT avg(kept::INT) FROM quality_rules JOIN labels USING (doc_id) WHERE n_words >= 20 AND quality = {}"
    assert fetch_one(db, keep_rate_sql.format(1)) > 0.99
    assert fetch_one(db, keep_rate_sql.format(0)) < 0.15


def test_fingerprints_are_hexadecimal_and_duplicates_share_a_component(db):
    rows = db.sql(
        "SELECT text, fingerprint FROM simhash_near_dedup NATURAL JOIN documents LIMIT 100"
    ).fetchall()
    assert all(
        hex_fingerprint == f"{fingerprint(text) & ALL_BITS:016x}"
        for text, hex_fingerprint in rows
    )
    group_by_text_sql = "SELECT text FROM simhash_near_dedup JOIN documents USING (doc_id) GROUP BY text"
    assert_no_rows(
        db,
        f"{group_by_text_sql} HAVING count(DISTINCT component_id) > 1 OR max(component_id) > min(doc_id)",
    )


def test_decontamination_flags_and_identifies_verbatim_benchmark_items(db):
    matches_sql = "benchmark_decontamination JOIN documents d USING (doc_id) JOIN benchmark b ON contains(d.text, b.text)"
    assert fetch_one(db, f"SELECT bool_and(contaminated) FROM {matches_sql}")
    assert_no_rows(
        db,
        f"FROM {matches_sql} WHERE n_items = 1 AND items_sha256 != sha256(item_id::VARCHAR)",
    )


def test_packing_sequence_count_is_near_optimal(db):
    n_sequences, n_tokens = fetch_one(
        db, "SELECT count(DISTINCT sequence_id), sum(length) FROM best_fit_packing"
    )
    assert n_sequences <= n_tokens / 2048 + 2
    assert fetch_one(
        db,
        'SELECT count(DISTINCT doc_id), max("offset" + length) FROM best_fit_packing',
    ) == (
        fetch_one(db, "SELECT count(*) FROM documents"),
        2048,
    )


def test_piece_checksums_match_token_ids(db):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    pieces_sql = "SELECT text, start, length, ids_crc32 FROM best_fit_packing JOIN documents USING (doc_id)"
    for text, start, length, checksum in db.sql(pieces_sql).fetchall():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        assert checksum == zlib.crc32(ids[start : start + length])


def test_shard_sizes_are_within_one_document_of_mean(db):
    mean_shard_size, max_doc_size = fetch_one(
        db, "SELECT sum(size) / 16, max(size) FROM histogram_sharding"
    )
    assert_no_rows(
        db,
        f"SELECT shard FROM histogram_sharding GROUP BY 1 HAVING abs(sum(size) - {mean_shard_size}) > {max_doc_size}",
    )
    rows = db.sql(
        "SELECT text, size, text_crc32 FROM histogram_sharding JOIN documents USING (doc_id)"
    ).fetchall()
    assert all(
        (size, crc) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for text, size, crc in rows
    )


def test_quality_and_toxicity_classifiers_are_accurate_on_held_out_labels(db):
    held_out_sql = "quality_classifier JOIN labels USING (doc_id) WHERE held_out"
    assert (
        fetch_one(db, f"SELECT avg((kept::INT = quality)::INT) FROM {held_out_sql}")
        > 0.97
    )
    positive_rate_sql = "SELECT avg(predicted) FROM toxicity JOIN labels USING (doc_id) WHERE held_out AND toxic = {}"
    assert fetch_one(db, positive_rate_sql.format(1)) > 0.8
    assert fetch_one(db, positive_rate_sql.format(0)) < 0.02


def test_every_licence_line_is_recognised(db):
    expected_sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, 'icense|rights reserved')"
    assert_same_rows(
        db, "SELECT doc_id FROM licence_scan WHERE category IS NOT NULL", expected_sql
    )


def test_url_rules_match_reference_sql_and_unmatched_urls_fall_back_to_model(db):
    rule_verdicts_sql = "SELECT page_id, host, path, rule, IF(rule IS NULL, NULL, verdict) FROM url_filter"
    assert_same_rows(db, rule_verdicts_sql, queries_sql.URL_RULE_VERDICTS)
    assert_no_rows(
        db,
        "FROM url_filter WHERE rule IS NULL AND verdict != IF(score > 0.5, 'block', 'allow')",
    )
    assert (
        fetch_one(
            db,
            "SELECT avg(((score > 0.5) = (verdict = 'block'))::INT) FROM url_filter WHERE rule NOT NULL",
        )
        > 0.8
    )


def test_extracted_text_matches_article_element(db):
    for page, text in db.sql(
        "SELECT html, text FROM html_extraction JOIN pages USING (page_id)"
    ).fetchall():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        assert text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
