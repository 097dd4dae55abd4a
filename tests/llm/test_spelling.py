import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastemill.llm import spelling
from tastemill.llm.spelling import count_words, group_variants, word_occurrences
from tests.llm.texts import enumerate_texts, make_edge_case_rows
from tests.support import sort_rows, collect_sorted


def extract_letter_runs(text):
    return [
        run.encode().lower().decode()
        for run in re.findall("[A-Za-z\u00c0-\u00ff]+", text or "")
    ]


def is_one_edit_apart(short, long):
    short, long = sorted([short, long], key=len)
    if len(long) - len(short) > 1 or short == long:
        return False
    prefix_len = next(
        (i for i, character in enumerate(short) if character != long[i]), len(short)
    )
    return short[prefix_len + (len(short) == len(long)) :] == long[prefix_len + 1 :]


def expected_spelling_groups(counts, find_neighbours=None):
    """Return the expected ``(word, form, root, n, n_near, form_n)`` rows, comparing all word pairs by default."""
    find_neighbours = find_neighbours or (
        lambda word: [other for other in counts if is_one_edit_apart(word, other)]
    )
    neighbours = {word: find_neighbours(word) for word in counts}
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sort_rows(
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    )


@pytest.mark.parametrize("longest_spelled", [spelling.LONGEST_SPELLED, 3, 0])
def test_groups_match_brute_force_on_dense_vocabulary(
    frame, monkeypatch, longest_spelled
):
    monkeypatch.setattr(spelling, "LONGEST_SPELLED", longest_spelled)
    monkeypatch.setattr(spelling, "ROTATIONS_PER_TASK", 2000)
    rng = random.Random(3)
    words = {
        *rng.sample(enumerate_texts("a$é😀", 5), 450),
        *enumerate_texts("a\uffee", 3),
    }
    counts = {
        word: rng.choice([3, 3, 5, 6, 12, 25, 50, 3 << 33]) for word in sorted(words)
    }
    assert collect_sorted(
        group_variants(frame(counts.items(), "word string, n bigint"))
    ) == expected_spelling_groups(counts)


def test_forms_require_double_frequency_break_ties_by_code_point_and_resolve_to_root(
    frame,
):
    counts = {
        "colour": 40,
        "color": 20,
        "colr": 10,
        "clr": 3,
        "colours": 21,
        "zebra": 8,
        "zobra": 8,
        "zbra": 4,
    }
    actual = collect_sorted(
        group_variants(frame(counts.items(), "word string, n bigint")),
        "word",
        "form",
        "root",
    )
    assert [row for row in actual if row[1]] == [
        ("clr", "colr", "colour"),
        ("color", "colour", "colour"),
        ("colr", "color", "colour"),
        ("zbra", "zebra", "zebra"),
    ]


def test_groups_words_from_documents_including_very_long_words(documents):
    long_word = "ab" * 20_000
    texts = [
        "Élan×vital ÉLAN×VITAL élan×vital straße Straße2strasse four-FOUR",
        f"{long_word} {long_word} {long_word[1:]}",
    ]
    rows = [
        (doc_id, text) for doc_id in (1, 1, None) for text in texts
    ] + make_edge_case_rows()
    counts = Counter(run for _, text in rows for run in extract_letter_runs(text))
    expected = expected_spelling_groups(
        {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    )
    docs_df = documents(rows).withColumns(
        {name: F.lit(0) for name in ("word", "run", "n", "rank")}
    )
    assert (
        collect_sorted(group_variants(count_words(word_occurrences(docs_df))))
        == expected
    )
    assert (long_word[1:], long_word, long_word, 3, 1, 6) in expected


def test_empty_input_returns_no_words(documents):
    assert group_variants(count_words(word_occurrences(documents([])))).count() == 0
