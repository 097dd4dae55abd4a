import math
import random
import re
from collections import Counter

import pytest

from tastemill.llm.measures import character_class
from tastemill.llm.quality_rules import (
    COUNTS,
    QualityThresholds,
    common_words,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.texts import SCHEMA, make_junk_variants, make_edge_case_rows, make_prose
from tests.support import approx_rows, sort_rows, collect_sorted

SCHEMA_WITH_LANGUAGE = f"{SCHEMA}, lang string"
GERMAN = "der die und in den von zu das mit sich".split()


def counted(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text or "")), sum(
        n - 1 for n in Counter(lines).values()
    )
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_counts_match_brute_force(documents):
    rng = random.Random(7)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "é#"]) + rng.choice([" ", " ", "\n", "\r\n", " \n"])
            for _ in range(n_words)
        )

    rows = [
        *((i, make_random_text(i % 60)) for i in range(300)),
        *make_edge_case_rows(),
    ]
    result_df = evaluate_quality(
        documents(
            [(*row, rng.choice(["en", None])) for row in rows], SCHEMA_WITH_LANGUAGE
        )
    )
    assert collect_sorted(result_df, "doc_id", *COUNTS, "base_failed") == sort_rows(
        (i, *counted(text)) for i, text in rows
    )
    assert result_df.filter("kept IS NULL OR kept AND base_failed").count() == 0


def test_uses_separate_reference_distribution_per_language(documents):
    inliers = [(make_prose(i, 20 + 9 * i), "en") for i in range(60)] + [
        (make_prose(i, 300, GERMAN), "de") for i in range(30)
    ]
    inliers += [
        (make_prose(1, 300, GERMAN), None),
        (make_prose(2, 300, ["och", "att"]), "sv"),
    ]
    outliers = [(text, "en") for text in make_junk_variants(make_prose(3, 400))] + [
        (make_prose(4, 400, GERMAN), "en")
    ]
    outliers += [(make_prose(5, 400).upper(), None)]
    result_df = evaluate_quality(
        documents(
            [(i, *row) for i, row in enumerate(inliers + outliers)],
            SCHEMA_WITH_LANGUAGE,
        )
    )
    assert collect_sorted(result_df, "doc_id", "kept") == [
        (i, i < len(inliers)) for i in range(len(inliers + outliers))
    ]
    assert collect_sorted(
        result_df.filter("word_distance IS NULL AND kept"), "doc_id"
    ) == [(0,), (1,), (2,), (3,), (90,), (91,)]


def distance(ours, usual):
    probabilities = [
        (ours[key] / ours.total(), usual[key] / usual.total()) for key in ours | usual
    ]
    return math.sqrt(
        sum(
            p * math.log2(2 * p / sum(pair))
            for pair in probabilities
            for p in pair
            if p
        )
        / 2
    )


def expected_filter_results(texts):
    """Return ``(kept, character_distance, word_distance)`` for each text in a single-language corpus."""
    tokenized = [re.findall("[a-z]+", text.lower()) for text in texts]
    counts = Counter(word for words in tokenized for word in words)
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:16]
    char_hists = [Counter(map(character_class, text)) for text in texts]
    word_hists = [
        Counter(word if word in top_words else None for word in words)
        for words in tokenized
    ]
    results = [(not counted(text)[-1],) for text in texts]
    for _ in range(2):
        reference_hists = [
            sum((hist for hist, row in zip(hists, results) if row[0]), Counter())
            for hists in (char_hists, word_hists)
        ]
        results = []
        for text, *doc_hists in zip(texts, char_hists, word_hists):
            (n_words, *_, failed), (char_distance, word_distance) = counted(text), map(
                distance, doc_hists, reference_hists
            )
            sampling_noise = 1 / (4 * math.log(2) * n_words)
            word_distance = word_distance if n_words >= 50 else None
            is_inlier = (
                char_distance**2 <= 0.15**2 + 7 * sampling_noise
                and (word_distance or 0) ** 2 <= 0.3**2 + 16 * sampling_noise
            )
            results.append((is_inlier and not failed, char_distance, word_distance))
    return results


def test_distances_and_verdicts_match_reference(documents):
    english = [make_prose(i, 10 + 7 * i) for i in range(50)] + make_junk_variants(
        make_prose(1, 200)
    )
    english += [
        f"{make_prose(i, 200)} {make_prose(i, 30 * i, GERMAN)} {make_prose(i, 3 * i).upper()}"
        for i in range(15)
    ]
    texts_by_language = {
        "en": english,
        "de": [make_prose(i, 150, GERMAN) for i in range(20)] + [make_prose(1, 400)],
    }
    rows = [
        (i, text, language)
        for language, texts in texts_by_language.items()
        for i, text in enumerate(texts)
    ]
    result_df = evaluate_quality(documents(rows, SCHEMA_WITH_LANGUAGE))
    expected = [
        (i, *row)
        for texts in texts_by_language.values()
        for i, row in enumerate(expected_filter_results(texts))
    ]
    assert collect_sorted(
        result_df, "doc_id", "kept", "character_distance", "word_distance"
    ) == approx_rows(expected)


def test_common_words_breaks_ties_by_code_point(frame):
    assert collect_sorted(
        common_words(frame([("en", "é z c b c")], "language string, text string"), 3)
    ) == [("en", "c b z")]


def test_uses_trusted_documents_as_reference_for_low_quality_corpus(documents):
    rows = [
        (i, make_prose(i, 300).upper() if i else make_prose(0, 300), "en")
        for i in range(10)
    ]
    trusted_df = documents(
        [(i, make_prose(-i, 500), "en") for i in range(10)], SCHEMA_WITH_LANGUAGE
    )
    assert collect_sorted(
        evaluate_quality(
            documents(rows, SCHEMA_WITH_LANGUAGE), QualityThresholds(), trusted_df
        ).filter("kept"),
        "doc_id",
    ) == [(0,)]


def test_jensen_shannon_distance_matches_hand_computed_values(frame):
    cases = [
        ([1, 3], [2, 6]),
        ([5, 0], [0, 1]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1, 1], None),
    ]
    pairs_df = frame(
        [(i, *case) for i, case in enumerate(cases)],
        "i int, p array<bigint>, q array<bigint>",
    )
    expected = [0.0, 1.0, math.sqrt(1.5 - 0.75 * math.log2(3)), None, None]
    assert collect_sorted(
        pairs_df.select("i", jensen_shannon_distance("p", "q"))
    ) == approx_rows(enumerate(expected))


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_handles_empty_and_all_null_input(documents, rows):
    assert collect_sorted(
        evaluate_quality(documents(rows, SCHEMA_WITH_LANGUAGE)), "n_words", "kept"
    ) == [(0, False)] * len(rows)
