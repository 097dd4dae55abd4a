import math
from decimal import Decimal

import numpy as np
import pytest

from tastemill.operators import ranking, statistics
from tests.support import approx_rows, collect_sorted


def column(frame, values, data_type: str = "int"):
    return frame([(value,) for value in values], f"x {data_type}")


def expected_box_stats(values: np.ndarray, quartiles=None) -> tuple:
    q1, median, q3 = (
        np.percentile(values, [25, 50, 75]) if quartiles is None else quartiles
    )
    inliers = values[
        (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
    ]
    return (
        len(values),
        *map(float, (q1, median, q3, inliers.min(), inliers.max())),
        len(values) - len(inliers),
    )


def test_histograms_keep_empty_bins_and_include_max_in_last_bin(frame):
    bins = statistics.histograms(column(frame, [0, 1, 3, 12, 12, None]), {"x": 4})
    assert collect_sorted(bins, "bin", "lo", "hi", "n") == [
        (1, 0, 3, 2),
        (2, 3, 6, 1),
        (3, 6, 9, 0),
        (4, 9, 12, 2),
    ]


def test_histograms_widen_constant_range_and_skip_all_null_columns(frame):
    df = frame([(3, None), (3, None)], "x int, y int")
    assert collect_sorted(
        statistics.histograms(df, {"x": 4, "y": 4}), "variable", "lo", "n"
    ) == [
        ("x", 2.5, 0),
        ("x", 2.75, 0),
        ("x", 3.0, 2),
        ("x", 3.25, 0),
    ]


def test_histograms_of_doubles_match_numpy(frame):
    values = np.random.default_rng(0).normal(size=300)
    counts, edges = np.histogram(values, 10)
    bins = statistics.histograms(column(frame, [*values, math.nan], "double"), ["x"])
    assert collect_sorted(bins, "lo", "n") == approx_rows(
        zip(edges[:-1].tolist(), counts.tolist(), strict=True)
    )


def test_category_shares_count_nulls_only_in_denominator(frame):
    shares = statistics.category_shares(
        column(frame, ["TV", "TV", "", None], "string"), ["x"]
    )
    assert collect_sorted(shares, "category", "n", "pct") == [
        ("", 1, 25.0),
        ("TV", 2, 50.0),
    ]


def test_scatter_counts_skip_null_coordinates(frame):
    df = frame(
        [(1, 8, 2), (1, 8, 3), (None, 8, 1), (2, None, 1)], "x int, y int, w int"
    )
    assert collect_sorted(statistics.scatter_counts(df, "y", ["x"], "w")) == [
        ("x", "1", 8, 5)
    ]


@pytest.mark.parametrize("rows_per_window", [ranking.ROWS_PER_WINDOW, 50])
def test_box_stats_match_numpy(frame, monkeypatch, rows_per_window):
    monkeypatch.setattr(ranking, "ROWS_PER_WINDOW", rows_per_window)
    groups = {
        None: [7],
        "few": [1, 2, 4, 100],
        "hot": np.random.default_rng(0).standard_cauchy(402).round(1).tolist(),
    }
    df = frame(
        [(g, float(x)) for g, xs in groups.items() for x in xs] + [("none", None)],
        "g string, x double",
    )
    actual = collect_sorted(
        statistics.box_stats(df, ["x"], ["g"]), "g", *statistics.BOX_MEASURES
    )
    assert actual == approx_rows(
        (g, *expected_box_stats(np.array(xs))) for g, xs in groups.items()
    )


def test_decimal_on_upper_fence_is_not_an_outlier(frame):
    values = [Decimal(text) for text in ("0.1", "0.1", "0.2", "0.3", "0.6")]
    stats = statistics.box_stats(column(frame, values, "decimal(2,1)"), ["x"]).first()
    assert (stats.whisker_hi, stats.n_outliers) == (0.6, 0)


def test_approx_quartiles_are_observed_values_within_rank_error(frame):
    values = np.sort(np.random.default_rng(1).exponential(size=4000))
    stats = statistics.approx_box_stats(
        column(frame, values, "double"), ["x"], rank_error=0.01
    ).first()
    quartiles = [stats.q1, stats.median, stats.q3]
    assert [values.tolist().index(q) / 4000 for q in quartiles] == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.011
    )
    assert tuple(stats[name] for name in statistics.BOX_MEASURES) == expected_box_stats(
        values, quartiles
    )


def test_correlations_use_pairwise_complete_rows(frame):
    rows = [
        (1e9 + 1, 2.0, 5),
        (1e9 + 2, 4.0, 5),
        (1e9 + 4, 3.0, 5),
        (None, 9.0, 5),
        (1e9, math.nan, 5),
    ]
    matrix = statistics.correlations(
        frame(rows, "x double, y double, flat int"), ["x", "y", "flat"]
    )
    actual = {(a, b): (n, r) for a, b, n, r in matrix.collect()}
    assert len(actual) == 9
    assert (
        actual["x", "y"]
        == actual["y", "x"]
        == (3, pytest.approx(np.corrcoef([1, 2, 4], [2, 4, 3])[0, 1]))
    )
    assert actual["x", "x"] == (4, 1)
    assert actual["x", "flat"] == (4, None)
