"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.llm import url_model
from tastemill.llm.url_filter import drop_blocked, classify_urls, url_rules
from tastemill.llm.url_model import (
    END,
    START,
    UrlModel,
    fit_url_model,
    store_with_surrogate_key,
    platt_scaling,
)
from tests.llm.texts import SYLLABLES
from tests.support import approx_rows, sort_rows, collect_sorted

SCHEMA = "page_id bigint, url string"
EXAMPLE_SCHEMA = "url string, rejected boolean"


def make_labelled_urls(seed, n, noise=0.0):
    """Yield ``(url, is_spam)`` pairs with random hosts, so only keywords in the hostname separate the classes."""
    rng = random.Random(seed)
    for _ in range(n):
        is_spam = rng.random() < 0.3
        name = "".join(rng.choices(SYLLABLES, k=4))
        keyword = rng.choice(
            ["casino", "pills", "bonus", "xxx"]
            if is_spam
            else ["library", "news", "docs", "wiki"]
        )
        host = rng.choice([f"{keyword}-{name}", f"{name}{keyword}"])
        yield f"https://{host}.example/{rng.randrange(10_000)}", is_spam != (
            rng.random() < noise
        )


def fit_markov_scorer(examples):
    def get_transitions(url):
        padded = START * 4 + url + END
        return [(padded[i - 4 : i], padded[i]) for i in range(4, len(padded))]

    transition_counts = {False: defaultdict(Counter), True: defaultdict(Counter)}
    for url, rejected in set(examples):
        for context, character in get_transitions(url):
            for start in range(5):
                transition_counts[rejected][context[start:]][character] += 1
    alphabet_size = len(transition_counts[False][""] | transition_counts[True][""]) + 1

    def probability(rejected, context, character):
        p = 1 / alphabet_size
        for start in range(4, -1, -1):
            if (counts := transition_counts[rejected][context[start:]]).total() >= 2:
                p = (counts[character] + 16 * len(counts) * p) / (
                    counts.total() + 16 * len(counts)
                )
        return p

    return lambda url: np.mean(
        [
            math.log(probability(True, *t) / probability(False, *t))
            for t in get_transitions(url)
        ]
    ).item()


@pytest.mark.parametrize("frequent_grams", [url_model.FREQUENT_GRAMS, 20])
def test_log_ratios_match_reference_markov_model(frame, monkeypatch, frequent_grams):
    monkeypatch.setattr(url_model, "FREQUENT_GRAMS", frequent_grams)
    examples = [
        *make_labelled_urls(1, 150),
        *[("http://é😀\n.example", True)] * 40,
        ("http://é😀\n.example", False),
    ]
    model = fit_url_model(
        frame([*examples, (None, True), ("unlabelled", None)], EXAMPLE_SCHEMA)
    )
    urls = [
        *(url for url, _ in make_labelled_urls(2, 40)),
        "",
        "é😀\n漢",
        "https://docs.example/" + "casino/" * 5000,
    ]
    reference_scorer = fit_markov_scorer(examples)
    scored_df = model.score(
        store_with_surrogate_key(frame([(url,) for url in urls], "url string"))
    )
    assert collect_sorted(scored_df, "url", "log_ratio") == approx_rows(
        (url, reference_scorer(url)) for url in urls
    )


def test_classifies_unseen_hosts_accurately_with_calibrated_scores(spark, frame):
    model = fit_url_model(frame(make_labelled_urls(3, 4000, noise=0.1), EXAMPLE_SCHEMA))
    urls, is_spam = zip(*make_labelled_urls(4, 600))
    predictions = collect_sorted(
        classify_urls(frame(enumerate(urls), SCHEMA), url_rules(spark), model),
        "page_id",
        "verdict",
        "score",
    )
    blocked = np.array([row[1] == "block" for row in predictions])
    scores = np.array([row[2] for row in predictions])
    assert (blocked == is_spam).mean() > 0.95
    assert scores[blocked].mean() == pytest.approx(0.9, abs=0.1)
    assert scores[~blocked].mean() == pytest.approx(0.1, abs=0.05)


def test_unseen_hosts_score_near_base_rate_when_hostnames_are_uninformative(
    spark, frame, tmp_path
):
    rng = random.Random(7)
    hosts = [
        (f"https://{''.join(rng.choices(SYLLABLES, k=6))}.example", rng.random() < 0.3)
        for _ in range(600)
    ]
    examples = [
        (f"{host}/{page}", is_blocked)
        for host, is_blocked in hosts[:400]
        for page in range(12)
    ]
    model = fit_url_model(frame(examples, EXAMPLE_SCHEMA))
    pages_df = frame(enumerate(h + "/1" for h, _ in hosts[400:]), SCHEMA)
    predictions = collect_sorted(
        classify_urls(pages_df, url_rules(spark), model), "page_id", "score"
    )
    assert np.mean([abs(score - 0.3) for _, score in predictions]) < 0.1

    model.write(str(tmp_path))
    loaded_model = UrlModel.read(spark, str(tmp_path))
    assert collect_sorted(
        classify_urls(pages_df, url_rules(spark), loaded_model), "page_id", "score"
    ) == approx_rows(predictions)


def test_platt_scaling_recovers_sigmoid_and_handles_separable_and_constant_values():
    values = np.linspace(-3, 3, 61)
    probabilities = 1 / (1 + np.exp(-(2 * values - 1)))
    actual = platt_scaling(
        np.tile(values, 2),
        np.repeat([1.0, 0.0], 61),
        np.concatenate([probabilities, 1 - probabilities]) * 1e6,
    )
    assert actual == pytest.approx((2, -1), abs=1e-3)
    labels = np.array([0.0, 1.0])
    counts = np.array([98.0, 98.0])
    assert platt_scaling(np.array([-1.0, 1.0]), labels, counts) == pytest.approx(
        (math.log(99), 0), abs=1e-6
    )
    assert sum(platt_scaling(np.ones(2), labels, counts)) == pytest.approx(0, abs=1e-6)


def test_longest_matching_rule_takes_precedence(spark, documents):
    rules_df = url_rules(
        spark,
        ["com/", "www.a.com/en/", "tie.org/"],
        ["A.com/en/", "tie.org/", "bare.net"],
    )
    cases = [
        ("https://a.com/en/1?x=/#y", "a.com", "/en/1", "A.com/en/", "block"),
        ("HTTP://M.WWW.A.COM/en/", "m.www.a.com", "/en/", "www.a.com/en/", "allow"),
        ("http://awww.a.com/en/", "awww.a.com", "/en/", "A.com/en/", "block"),
        ("http://Éa.com/EN/", "Éa.com", "/EN/", "com/", "allow"),
        ("http://tie.org/\n", "tie.org", "/\n", "tie.org/", "block"),
        ("://bare.net#/x", "bare.net", "", "bare.net", "block"),
        ("http://a.com?to=http://a.com/en/", "a.com", "", None, "allow"),
        ("http://a.com:80/en/", "a.com:80", "/en/", None, "allow"),
        (
            f"x://{'a.' * 50_000}com/en/",
            f"{'a.' * 50_000}com",
            "/en/",
            "A.com/en/",
            "block",
        ),
        *((url, "", "", None, "allow") for url in ("a.com/en/", "", None, None)),
    ]
    rows = [(i % 11 or None, case[0]) for i, case in enumerate(cases)] * 2
    pages_df = documents(rows, SCHEMA).withColumns(
        {name: F.lit(0) for name in ("host", "rule", "verdict", "page")}
    )
    expected = sort_rows((row[0], *case[1:]) for row, case in zip(rows, cases * 2))
    assert (
        collect_sorted(
            classify_urls(pages_df, rules_df, threshold=1).drop("log_ratio", "score")
        )
        == expected
    )
    allowed_df = drop_blocked(pages_df, rules_df, threshold=1)
    assert allowed_df.columns == pages_df.columns
    assert collect_sorted(allowed_df, "page_id", "url") == sort_rows(
        row for row, case in zip(rows, cases * 2) if case[4] == "allow"
    )


def test_model_trained_on_rule_verdicts_generalises_to_other_domains(spark, frame):
    matched_urls = [
        url.replace(".example", ".bad" if is_spam else ".good")
        for url, is_spam in make_labelled_urls(5, 600)
    ]
    urls, is_spam = zip(*make_labelled_urls(6, 100))
    pages_df = frame(enumerate([*urls, *matched_urls]), SCHEMA)
    verdicts = collect_sorted(
        classify_urls(pages_df, url_rules(spark, ["good"], ["bad"])).filter(
            "rule IS NULL"
        )
    )
    assert (
        np.mean(
            [
                (row[4] == "block") == label
                for row, label in zip(verdicts, is_spam, strict=True)
            ]
        )
        > 0.9
    )
    blocklist_only_df = classify_urls(pages_df, url_rules(spark, block=["bad"])).filter(
        "rule IS NULL"
    )
    assert set(collect_sorted(blocklist_only_df, "verdict", "score")) == {
        ("allow", 0.5)
    }


def test_handles_empty_input_and_rejects_unknown_verdict(spark, frame):
    assert classify_urls(frame([], SCHEMA), url_rules(spark, ["com/"])).count() == 0
    with pytest.raises(ValueError, match="deny"):
        classify_urls(
            frame([], SCHEMA), frame([("com/", "deny")], "rule string, verdict string")
        )
