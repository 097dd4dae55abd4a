from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.llm.quality_classifier import (
    classify_quality,
    url_levels,
    with_site_priors,
)
from tests.llm.texts import SCHEMA, make_junk_variants, make_edge_case_rows, make_prose
from tests.support import approx_rows, collect_sorted

SCHEMA_WITH_URL = f"{SCHEMA}, url string"
LABEL_SCHEMA = "doc_id bigint, quality int"
PRIORS = ["overall", "of_host", "of_path"]
UNLABELLED = 1000


@pytest.fixture(scope="module")
def scored(documents, frame):
    """Score synthetic sites: a good host with one spam path, and a bad host. One text also appears under five URLs."""
    prefixes = [
        "https://www.good.test/news",
        "http://GOOD.test/blog",
        "https://good.test/spam",
        "https://bad.test/a",
    ]
    texts = (
        (
            make_prose(i, 80)
            if i % 4 < 2
            else make_junk_variants(make_prose(i, 80))[i // 4 % 4]
        )
        for i in range(320)
    )
    rows = [(i, text, f"{prefixes[i % 4]}/{i}") for i, text in enumerate(texts)]
    urls = [
        f"{prefixes[0]}/x",
        "https://new.test/a/x",
        "not a url",
        f"{prefixes[2]}/x",
        f"{prefixes[3]}/x",
    ]
    rows += [(UNLABELLED + i, make_prose(999, 80), url) for i, url in enumerate(urls)]
    labels = [
        *((i, int(i % 4 < 2)) for i in range(320) if i % 3),
        (1, 1),
        (3, None),
        (None, 1),
    ]
    docs_df = documents(
        [*rows, *((*row, None) for row in make_edge_case_rows())], SCHEMA_WITH_URL
    )
    return classify_quality(
        docs_df, frame(labels, LABEL_SCHEMA), url_levels("url"), most_examples=150
    ).collect()


def test_classifies_held_out_documents_correctly(scored):
    held_out = [row for row in scored if row.doc_id in range(0, 320, 3)]
    assert np.mean([row.kept == (row.doc_id % 4 < 2) for row in held_out]) == 1


def test_score_of_identical_text_depends_on_host_and_path(scored):
    duplicates = sorted(
        row for row in scored if row.doc_id in range(UNLABELLED, UNLABELLED + 5)
    )
    good, unseen, malformed, bad_path, bad_host = duplicates
    assert len({row.text_score for row in duplicates}) == 1
    assert (
        good.score > unseen.score == malformed.score > bad_path.score > bad_host.score
    )
    assert good.host_prior == bad_path.host_prior == pytest.approx(2 / 3, abs=0.02)
    assert unseen.path_prior == pytest.approx(0.5, abs=0.03)


def test_edge_case_rows_are_scored_and_blank_texts_score_zero(scored):
    assert len(scored) == 325 + len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in scored)
    assert [
        (row.score, row.kept) for row in scored if row.doc_id in range(10_000, 10_005)
    ] == [(0, False)] * 5


def test_sparse_site_shrinkage_matches_true_prior_strength(frame):
    rng, strength = np.random.default_rng(8), 6
    rates = rng.beta(0.7 * strength, 0.3 * strength, 400)
    rows = [
        (f"h{host}", f"p{i % 3}", float(rng.random() < rate))
        for host, rate in enumerate(rates)
        for i in range(30)
    ]
    rows += [("sparse", "p0", 0.0)] * 3
    priors_df = with_site_priors(
        frame(rows, "host string, path string, good double"),
        "good",
        ["host", "path"],
        PRIORS,
    )
    global_prior, host_prior, path_prior = (
        priors_df.filter("host = 'sparse'").select(*PRIORS).first()
    )
    assert host_prior == pytest.approx(
        global_prior * strength / (strength + 2), abs=0.03
    )
    # All paths on a host share the same rate, so the path prior stays close to the host prior.
    assert path_prior == pytest.approx(host_prior, abs=0.02)


def expected_priors(rows):
    """Return the global mean and the host and path credibility estimates for each ``(host, path, outcome)`` row."""
    priors = [
        [np.mean([row[2] for row in rows if row[2] is not None]).item()] for _ in rows
    ]
    for depth in (1, 2):
        by_site, by_parent = defaultdict(list), defaultdict(list)
        for row in rows:
            if None not in (*row[:depth], row[2]):
                by_site[row[:depth]].append(row[2])
        for site, outcomes in by_site.items():
            by_parent[site[:-1]].append(outcomes)
        within_var = sum(
            np.var(group) * len(group) for group in by_site.values()
        ) / sum(len(group) - 1 for group in by_site.values())
        pooled = [
            (group, sum(siblings, []))
            for siblings in by_parent.values()
            for group in siblings
        ]
        between_ss = sum(
            len(group) * (np.mean(group) - np.mean(parent)) ** 2
            for group, parent in pooled
        )
        scale = sum(
            len(group) * (1 - len(group) / len(parent)) for group, parent in pooled
        )
        strength = max(
            1,
            within_var
            * scale
            / (between_ss - (len(by_site) - len(by_parent)) * within_var),
        )
        for row, row_priors in zip(rows, priors):
            other_outcomes = list(by_site.get(row[:depth], []))
            if row[2] in other_outcomes:
                other_outcomes.remove(row[2])
            row_priors.append(
                float(
                    (sum(other_outcomes) + strength * row_priors[-1])
                    / (len(other_outcomes) + strength)
                )
            )
    return priors


def test_priors_match_reference(frame):
    rng = np.random.default_rng(4)
    sites = zip(rng.geometric(0.2, 400).tolist(), rng.integers(4, size=400).tolist())
    rows = [
        (host, path, (host % 3 + (host * path) % 4) / 12 + rng.random() / 2)
        for host, path in sites
    ]
    rows += [(None, 1, 0.1), (1, None, 0.9), (1, 1, None), (99, 1, None), rows[0]]
    df = frame(
        [(i, *row) for i, row in enumerate(rows)],
        "i int, host int, path int, good double",
    )
    actual = collect_sorted(
        with_site_priors(df, "good", ["host", "path"], PRIORS), "i", *PRIORS
    )
    assert actual == approx_rows(
        (i, *row_priors) for i, row_priors in enumerate(expected_priors(rows))
    )


def test_handles_empty_labels_and_empty_input(documents, frame):
    levels = {"host": F.lit("one")}
    empty_labels_df = frame([], LABEL_SCHEMA)
    assert collect_sorted(
        classify_quality(documents([(1, "a"), (2, "b")]), empty_labels_df, levels),
        "score",
    ) == [(0.5,), (0.5,)]
    assert classify_quality(documents([]), empty_labels_df, levels).count() == 0
