import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tastemill.operators.collocations import PairCounts, words_and_phrases
from tests.support import approx_rows, collect_sorted

SYNOPSIS_SCHEMA = "anime_id bigint, synopsis string"
STOP_WORDS = ["the", "the", "it", "don't"]


@pytest.fixture(scope="module")
def stop_words(frame):
    return frame([(word,) for word in STOP_WORDS], "word string")


def merge_term_variants(counts):
    canonical = {
        term: term[:-1] if re.search("(?<!s)s$", term) and term[:-1] in counts else term
        for term in counts
    }
    return Counter(canonical[term] for term in counts.elements()), canonical


def expected_word_cloud(texts, phrase_score):
    docs = [
        [w.removesuffix("'s") for w in re.findall(r"\w[\w']*", (text or "").lower())]
        for text in texts
    ]
    docs = [[word for word in doc if not word.isnumeric()] for doc in docs]
    unigrams, canonical = merge_term_variants(
        Counter(word for doc in docs for word in doc if word not in STOP_WORDS)
    )
    bigrams, _ = merge_term_variants(
        Counter(
            " ".join(pair)
            for doc in docs
            for pair in pairwise(doc)
            if not {*pair} & {*STOP_WORDS}
        )
    )
    total = unigrams.total()
    terms = Counter(unigrams)
    scores = {}
    for bigram, c in bigrams.items():
        a, b = (unigrams[canonical[word]] for word in bigram.split())
        contingency = [[c, a - c], [b - c, total - a - b + c]]
        cells = [
            (row[j], sum(row) * (contingency[0][j] + contingency[1][j]) / total)
            for row in contingency
            for j in (0, 1)
        ]
        if (
            total not in (a, b)
            and (score := 2 * sum(n * math.log(n / e) for n, e in cells if n > 0))
            > phrase_score
        ):
            terms[bigram], scores[bigram] = c, score
            terms.subtract([canonical[word] for word in bigram.split()] * c)
    ranked = sorted((-n, term) for term, n in terms.items() if n > 0)
    return [
        (term, rank, -n, n / ranked[0][0], scores.get(term))
        for rank, (n, term) in enumerate(ranked, 1)
    ]


@pytest.mark.parametrize("phrase_score", [30, 2])
def test_word_cloud_matches_brute_force(frame, stop_words, phrase_score):
    rng = random.Random(2)
    fragments = "The it's don't cat cats CAT's glass glas s 1999 ½ 4x4 café robots giants".split()
    fragments += [
        "giant robot",
        "Giant, robots",
        "giants robot",
        "tea 42 party's",
        "very very very",
        "sea the shore",
    ]
    texts = [
        " ".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(150)
    ] + [None, "", "alone"]
    result_df = words_and_phrases(
        frame(enumerate(texts), SYNOPSIS_SCHEMA), stop_words, phrase_score=phrase_score
    )
    expected = expected_word_cloud(texts, phrase_score)
    assert collect_sorted(result_df) == approx_rows(expected)
    assert {"giant robot", "tea party", "very very"} <= {row[0] for row in expected}
    assert not {"giant robots", "sea shore", "very"} & {row[0] for row in expected}


def test_single_word_corpus_scores_zero_and_empty_corpus_has_no_terms(
    frame, stop_words
):
    counts = PairCounts.of(
        frame([(1, "la " * 100), (2, "la")], SYNOPSIS_SCHEMA), stop_words
    )
    assert collect_sorted(counts.scored(), "term", "n", "score") == [("la la", 99, 0)]
    assert words_and_phrases(frame([], SYNOPSIS_SCHEMA), stop_words).count() == 0
