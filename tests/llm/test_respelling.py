import random
import re

from pyspark.sql import functions as F

from tastemill.llm.respelling import normalise_spelling
from tastemill.llm.spelling import LETTERS
from tests.llm.texts import make_edge_case_rows
from tests.support import collect_sorted

GROUP_SCHEMA = "word string, root string"
# Synthetic misspellings for testing.
ROOTS = {
    "colr": "colour",
    "color": "colour",
    "colour": "colour",
    "caféé": "café",
    "words": "sword",
}


def reference_respell(text):
    def replace(match):
        token = match.group()
        word = token.encode().lower().decode()
        if (root := ROOTS.get(word, word)) == word:
            return token
        return (
            root.upper()
            if token.isupper()
            else root.capitalize() if token[0].isupper() else root
        )

    return text and re.sub(f"{LETTERS}+", replace, text)


def test_matches_reference_substitution_and_preserves_other_columns(documents, frame):
    rng = random.Random(3)
    parts = [
        *ROOTS,
        "Color",
        "COLR",
        "cOLOR",
        "CAFéé",
        "é",
        " ",
        " ",
        ", ",
        "\n",
        "😀",
        "7",
    ]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 12)))) for i in range(300)]
    rows += [
        (300, "colr Color " * 50_000),
        *[(301, "color")] * 3,
        *make_edge_case_rows(),
    ]
    conflicting_columns = {
        name: F.lit(1) for name in ("digest", "row", "edits", "runs", "word", "root")
    }
    groups_df = frame(
        [*ROOTS.items(), ("colr", "zebra"), (None, "x"), ("one", None)], GROUP_SCHEMA
    )
    expected_df = documents(
        [(doc_id, reference_respell(text)) for doc_id, text in rows]
    ).withColumns(conflicting_columns)
    actual_df = normalise_spelling(
        documents(rows).withColumns(conflicting_columns), groups_df
    )
    assert actual_df.columns == expected_df.columns
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_empty_tables(documents, frame):
    assert (
        normalise_spelling(documents([]), frame(ROOTS.items(), GROUP_SCHEMA)).count()
        == 0
    )
    assert collect_sorted(
        normalise_spelling(documents([(1, "colr")]), frame([], GROUP_SCHEMA)), "text"
    ) == [("colr",)]
