from collections import Counter
from dataclasses import replace

import pytest

from tastemill.llm import manifest_changes
from tastemill.llm.manifest import TreeShape, build_manifest
from tastemill.llm.manifest_changes import changed_rows
from tests.support import sort_rows, collect_sorted

SCHEMA = "doc_id bigint, lang string, text string"
SHAPE = TreeShape(("doc_id", "lang", "text"), arity=3, block_height=2)
ROWS = [(i, ["en", "de", None][i % 3], f"text {i}") for i in range(120)] + [
    (None, "en", None),
    (5, None, "text 5"),
]


@pytest.fixture(scope="module")
def sealed(documents):
    return lambda rows: build_manifest(documents(rows, SCHEMA), SHAPE)


@pytest.fixture(scope="module")
def recorded(sealed):
    return sealed(ROWS)


def expected_diff(old, new):
    removed, added = (
        Counter(row[0] for row in (Counter(a) - Counter(b)).elements())
        for a, b in ((old, new), (new, old))
    )
    change_types = {
        (True, True): "changed",
        (True, False): "removed",
        (False, True): "added",
    }
    return sort_rows(
        (i, removed[i], added[i], change_types[i in removed, i in added])
        for i in removed | added
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *ROWS[2:120],
            (1, "a new group", "text 1"),
            (None, "en", ""),
            ROWS[9],
            (500, "de", "long " * 100_000),
        ],
    ],
    ids=["emptied", "edited"],
)
def test_changes_match_row_level_diff(sealed, recorded, rows):
    assert collect_sorted(changed_rows(recorded, sealed(rows))) == expected_diff(
        ROWS, rows
    )


def test_single_edit_compares_only_the_affected_block(sealed, recorded):
    edited_manifest = sealed(
        [(60, "en", "edited") if row[0] == 60 else row for row in ROWS]
    )
    assert collect_sorted(changed_rows(recorded, edited_manifest)) == [
        (60, 1, 1, "changed")
    ]
    assert (
        manifest_changes._unmatched_block_leaves(recorded, edited_manifest).count()
        == SHAPE.block_leaves
    )
    assert changed_rows(recorded, recorded).count() == 0


def test_rejects_manifests_with_different_shapes(recorded):
    with pytest.raises(ValueError, match="same shape"):
        changed_rows(recorded, replace(recorded, shape=TreeShape()))
