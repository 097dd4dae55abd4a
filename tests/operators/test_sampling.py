from collections import Counter
from hashlib import md5

import numpy as np
import pytest

from tastemill.operators import sampling
from tests.support import collect_sorted


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(200, [29, 29, 29, 29, 28, 28, 28]), (3, [1, 1, 1]), (0, [])]
)
def test_split_evenly_puts_larger_chunks_first(spark, n_rows, sizes):
    chunks = collect_sorted(
        sampling.split_evenly(spark.range(n_rows), ["id"], 7), "id", "chunk"
    )
    assert [chunk for _, chunk in chunks] == [
        chunk for chunk, size in enumerate(sizes, 1) for _ in range(size)
    ]


@pytest.mark.parametrize("digits_per_pass", [3, 1])
def test_folds_follow_hash_order_regardless_of_pass_count(
    spark, monkeypatch, digits_per_pass
):
    monkeypatch.setattr(sampling, "DIGITS_PER_PASS", digits_per_pass)
    folds = dict(sampling.assign_random_folds(spark.range(1003), ["id"], 5).collect())
    ids_in_hash_order = sorted(
        folds, key=lambda row_id: md5(str(row_id).encode()).hexdigest()
    )
    assert [folds[row_id] for row_id in ids_in_hash_order] == [1] * 201 + [2] * 201 + [
        3
    ] * 201 + [4] * 200 + [5] * 200


def test_fold_count_can_exceed_row_count(spark):
    assert collect_sorted(
        sampling.assign_random_folds(spark.range(2), ["id"], 5, seed=1), "fold"
    ) == [(1,), (2,)]
    assert sampling.assign_random_folds(spark.range(0), ["id"], 5).collect() == []


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(-500, 500)
    sample = collect_sorted(sampling.sample_exactly(df, ["id"], 100, seed=1))
    assert len(set(sample)) == 100
    assert sample == collect_sorted(
        sampling.sample_exactly(df.repartition(7), ["id"], 100, seed=1)
    )
    assert (
        len(
            set(sample)
            & set(collect_sorted(sampling.sample_exactly(df, ["id"], 100, seed=2)))
        )
        < 30
    )


@pytest.mark.parametrize(("size", "drawn"), [(0, 0), (10, 10), (11, 10)])
def test_sample_size_can_be_zero_and_is_capped_at_row_count(spark, size, drawn):
    assert sampling.sample_exactly(spark.range(10), ["id"], size).count() == drawn


def test_holdout_size_is_rounded_up_without_floating_point_error(spark):
    subset_counts = Counter(
        row.subset
        for row in sampling.holdout_split(spark.range(100), ["id"], 0.07).collect()
    )
    assert subset_counts == {"test": 7, "train": 93}


def test_invalid_split_parameters_raise(spark):
    with pytest.raises(ValueError, match="test_share"):
        sampling.holdout_split(spark.range(3), ["id"], 1)
    with pytest.raises(ValueError, match="two folds"):
        sampling.assign_random_folds(spark.range(3), ["id"], 1)


@pytest.mark.parametrize("unit", [10, 10**12])
def test_samples_are_hypergeometric_for_any_population_size(unit):
    rng = np.random.default_rng(0)
    samples = np.array(
        [
            sampling._sample_multivariate_hypergeometric(
                rng, np.array([unit, 3 * unit]), 2 * unit
            )
            for _ in range(1000)
        ]
    )
    expected_std = (2 * unit * 3 / 16 * 2 * unit / (4 * unit - 1)) ** 0.5
    assert (samples.sum(axis=1) == 2 * unit).all()
    assert abs(samples[:, 0].mean() - unit / 2) < 0.15 * expected_std
    assert samples[:, 0].std() == pytest.approx(expected_std, rel=0.1)


def test_quota_batches_sample_chunks_proportionally_without_carrying_over_shortfall(
    spark, frame
):
    title_expr = "CASE WHEN id < 100 THEN 1 WHEN id < 2100 THEN 2 WHEN id < 2990 THEN 3 ELSE 99 END"
    ratings_df = spark.range(3000).selectExpr(
        "id AS rating_id", f"{title_expr} AS anime_id"
    )
    title_chunks_df = frame([(1, 1), (2, 2), (3, 3)], "anime_id int, chunk int")
    counts = Counter(
        collect_sorted(
            sampling.assign_quota_batches(ratings_df, title_chunks_df, 3, seed=5),
            "chunk",
            "batch",
        )
    )
    assert (counts[1, 1], counts[2, 2], counts[None, None]) == (100, 1000, 10)
    assert counts[2, 3] + counts[3, 3] == 1000
    assert counts[2, 3] == pytest.approx(1000 * 1000 / 1890, abs=45)
    assert counts[2, None] + counts[3, None] == 890


def test_permutation_yields_each_position_exactly_once(spark):
    positions_df = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0L, id - 1)) AS position", "3L AS secret"
    )
    permuted_df = sampling.with_permuted_position(
        positions_df, "position", "size", "secret", "at"
    )
    assert collect_sorted(permuted_df, "size", "at") == [
        (size, pos) for size in range(1, 40) for pos in range(size)
    ]


def test_first_two_permuted_positions_are_uniformly_distributed(spark):
    positions_df = spark.range(6000).selectExpr(
        "id", "4L AS size", "explode(array(0L, 1L)) AS position"
    )
    permuted = [
        pos
        for *_, pos in collect_sorted(
            sampling.with_permuted_position(
                positions_df, "position", "size", "id", "at"
            )
        )
    ]
    counts = Counter(zip(permuted[::2], permuted[1::2], strict=True))
    assert len(counts) == 12
    assert all(400 < count < 600 for count in counts.values())
