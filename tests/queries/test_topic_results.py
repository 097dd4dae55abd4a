"""Invariant tests for the vocabulary, sketch and topic model queries."""

import numpy as np
import pytest

from tastemill.operators.corpus import SYNOPSIS_STOP_WORDS
from tastemill.queries import text
from tastemill.queries.shared_sql import decode_entities_sql, nullify_missing_sql
from tastemill.queries.text_sql import BAG_OF_WORDS
from tests import by_hand
from tests.queries.running import assert_ranked, of
from tests.support import assert_no_rows, assert_same_rows, fetch_one

TERM_COUNTS_SQL = f"(SELECT term, count(*) AS doc_freq, sum(n) AS n FROM ({BAG_OF_WORDS}) GROUP BY term)"
TOPIC_WEIGHTS_SQL = "[synopsis_topic_1, synopsis_topic_2, synopsis_topic_3]::DOUBLE[]"


def tokenize_synopses(db, query: str) -> dict[int, list[str]]:
    stop_words = {
        *SYNOPSIS_STOP_WORDS,
        *fetch_one(db, "SELECT list(word) FROM stop_words"),
    }
    return {
        anime_id: by_hand.tokens(synopsis, stop_words)
        for anime_id, synopsis in db.sql(query).fetchall()
    }


def assert_valid_weights(weights: np.ndarray) -> None:
    assert ((weights == 0) | (weights >= 0.01)).all()
    assert ((weights.sum(axis=1) >= 0.979) & (weights.sum(axis=1) <= 1.001)).all()


@of(text.synopsis_tokens)
def test_tokenization_follows_unicode_rules(db):
    expected = tokenize_synopses(db, "SELECT anime_id, synopsis FROM stored_catalog")
    assert dict(db.sql("SELECT anime_id, tokens FROM result").fetchall()) == expected


@of(text.synopsis_vocabulary)
def test_vocabulary_assigns_contiguous_ids_to_all_terms(db):
    assert_same_rows(
        db, "SELECT term, doc_freq, n FROM result", f"FROM {TERM_COUNTS_SQL}"
    )
    assert_no_rows(
        db, "FROM result QUALIFY term_id != row_number() OVER (ORDER BY term_id) - 1"
    )


@of(text.approx_top_terms)
def test_approximate_counts_are_within_error_bounds(db):
    n_terms, n_tokens = fetch_one(db, f"SELECT count(*), sum(n) FROM {TERM_COUNTS_SQL}")
    assert (
        fetch_one(db, "SELECT count(*), count(DISTINCT term) FROM result")
        == (min(100, n_terms),) * 2
    )
    assert (
        fetch_one(
            db,
            f"SELECT max(abs(n_estimate - n)) FROM result JOIN {TERM_COUNTS_SQL} USING (term)",
        )
        <= n_tokens / 10_000
    )
    min_top_count = fetch_one(
        db, f"SELECT min(n) FROM {TERM_COUNTS_SQL} SEMI JOIN result USING (term)"
    )
    assert_no_rows(
        db,
        f"FROM {TERM_COUNTS_SQL} ANTI JOIN result USING (term) WHERE n > {min_top_count + n_tokens / 5000}",
    )
    assert_ranked(db, "NULL", "n_estimate DESC, term")


@of(text.synopsis_topics_build)
def test_every_title_has_valid_topic_weights(db):
    assert_same_rows(
        db, "SELECT anime_id FROM result", "SELECT anime_id FROM stored_catalog"
    )
    assert_no_rows(
        db,
        "FROM result QUALIFY synopsis_topics_id != row_number() OVER (ORDER BY synopsis_topics_id)",
    )
    assert_valid_weights(
        np.array(fetch_one(db, f"SELECT list({TOPIC_WEIGHTS_SQL}) FROM result"))
    )
    without_tokens_sql = f"result ANTI JOIN ({BAG_OF_WORDS}) USING (anime_id)"
    assert (
        fetch_one(db, f"SELECT DISTINCT {TOPIC_WEIGHTS_SQL} FROM {without_tokens_sql}")
        == [0.3333] * 3
    )


@of(text.synopsis_topics_build)
def test_term_overlap_is_higher_within_topics_than_across_topics(db):
    dominant_topic_sql = f"SELECT anime_id, list_position({TOPIC_WEIGHTS_SQL}, list_max({TOPIC_WEIGHTS_SQL})) AS topic FROM result"
    db.sql(
        f"FROM ({BAG_OF_WORDS}) JOIN ({dominant_topic_sql}) USING (anime_id)"
    ).create("uses")

    def count_pairs(group_by: str) -> float:
        group_sizes_sql = (
            f"SELECT count(DISTINCT anime_id) AS n FROM uses GROUP BY {group_by}"
        )
        return fetch_one(db, f"SELECT sum(n * (n - 1) / 2) FROM ({group_sizes_sql})")

    within_topic_overlap = count_pairs("term, topic") / count_pairs("topic")
    cross_topic_overlap = (count_pairs("term") - count_pairs("term, topic")) / (
        count_pairs("()") - count_pairs("topic")
    )
    assert within_topic_overlap >= 1.2 * cross_topic_overlap


@of(text.learned_topic_terms)
def test_topics_are_distinct_distributions_over_vocabulary(db):
    assert db.sql(
        "SELECT topic, count(DISTINCT term) FROM result GROUP BY ALL ORDER BY ALL"
    ).fetchall() == [(topic, 30) for topic in (1, 2, 3)]
    assert_ranked(db, "topic", "probability DESC, term")
    assert_no_rows(db, f"FROM result ANTI JOIN {TERM_COUNTS_SQL} USING (term)")
    assert_no_rows(
        db,
        "SELECT topic FROM result GROUP BY topic HAVING min(probability) <= 0 OR sum(probability) > 1",
    )
    assert fetch_one(
        db,
        "SELECT sum(prevalence) FROM (SELECT DISTINCT topic, prevalence FROM result)",
    ) == pytest.approx(1)
    shared_terms_sql = (
        "FROM result a JOIN result b ON a.term = b.term AND a.topic < b.topic"
    )
    assert_no_rows(
        db,
        f"SELECT a.topic, b.topic {shared_terms_sql} GROUP BY ALL HAVING count(*) > 25",
    )
    assert_no_rows(
        db,
        f"FROM (FROM {TERM_COUNTS_SQL} ORDER BY n DESC LIMIT 5) ANTI JOIN result USING (term)",
    )


@of(text.learned_topic_relevance)
def test_relevance_without_lift_equals_log_probability(db, results):
    db.register("leading_terms", results[text.learned_topic_terms])
    assert_ranked(db, "topic, blend_pct", "round(relevance, 9) DESC, term")
    join_sql = "result JOIN leading_terms USING (topic, place) WHERE blend_pct = 100"
    assert fetch_one(
        db,
        f"SELECT count(*), max(abs(relevance - ln(probability))) < 1e-6 FROM {join_sql}",
    ) == (90, True)


@of(text.new_title_topics)
def test_new_title_weights_are_inferred_from_in_vocabulary_tokens(db):
    synopsis_sql = decode_entities_sql(
        f"CASE WHEN NOT contains({nullify_missing_sql('sypnopsis')}, 'No synopsis') THEN sypnopsis ELSE '' END"
    )
    new_title_tokens = tokenize_synopses(
        db,
        f"""SELECT mal_id, {synopsis_sql} FROM synopsis_feed WHERE mal_id NOT IN (SELECT anime_id FROM stored_catalog)
        QUALIFY row_number() OVER (PARTITION BY mal_id ORDER BY file_date DESC, line_no DESC) = 1""",
    )
    vocabulary = set(fetch_one(db, f"SELECT list(term) FROM {TERM_COUNTS_SQL}"))
    expected = [
        (anime_id, len(tokens), sum(token in vocabulary for token in tokens))
        for anime_id, tokens in new_title_tokens.items()
    ]
    assert db.sql(
        "SELECT anime_id, n_tokens, n_known FROM result ORDER BY ALL"
    ).fetchall() == sorted(expected)
    assert_valid_weights(np.array(fetch_one(db, "SELECT list(weights) FROM result")))
    assert_no_rows(
        db, "FROM result WHERE n_known = 0 AND weights != [1 / 3, 1 / 3, 1 / 3]"
    )


@of(text.topic_training_bounds)
def test_training_bound_increases_until_convergence(db):
    bounds = fetch_one(db, "SELECT list(bound ORDER BY n_updates) FROM result")
    assert bounds[:-1] == sorted(bounds[:-1])
    assert bounds[-1] - bounds[-2] < 4e-4 * abs(bounds[-1])
