"""Tests for samples, splits and streams, whose sizes and sources are deterministic but whose exact rows are not."""

import math

from tastemill.operators.sampling import chunk_sizes
from tastemill.queries import sampling, streams
from tastemill.queries.shared_sql import RATED_LINES
from tests.queries.running import of
from tests.support import assert_no_rows, assert_same_rows, fetch_one

RATING_COLUMNS_SQL = "rating_id, user_id, anime_id, rating"
LARGE_GROUPS = (
    "anime_id",
    "rating >= 7",
    "rating_id > (SELECT median(rating_id) FROM active)",
)


def expected_batch_sizes(db) -> list[int]:
    """Return the size of each of seven batches: the quota, capped at the released ratings not yet sampled."""
    counts_by_chunk = dict(db.sql("""SELECT chunk, count(*) FROM stored_ratings
            JOIN (SELECT anime_id, ntile(7) OVER (ORDER BY anime_id) AS chunk FROM stored_catalog) USING (anime_id)
            GROUP BY chunk""").fetchall())
    quota = round(fetch_one(db, "SELECT count(*) FROM stored_ratings") / 7)
    remaining = 0
    sizes = []
    for chunk in range(1, 8):
        remaining += counts_by_chunk.get(chunk, 0)
        sizes.append(min(quota, remaining))
        remaining -= sizes[-1]
    return sizes


def assert_about_a_fifth_per_group(db, condition: str) -> None:
    for group in LARGE_GROUPS:
        imbalance_filter = (
            f"count(*) >= 2000 AND avg(({condition})::INT) NOT BETWEEN 0.16 AND 0.24"
        )
        assert_no_rows(
            db,
            f"SELECT {group} AS part FROM result GROUP BY part HAVING {imbalance_filter}",
        )


@of(sampling.tuning_sample)
def test_sample_has_exact_size_and_no_duplicates(db):
    size = min(
        sampling.TUNING_SAMPLE_SIZE, fetch_one(db, "SELECT count(*) FROM active")
    )
    assert fetch_one(db, "SELECT count(*) FROM result") == size
    assert_no_rows(
        db, f"FROM result EXCEPT ALL SELECT {RATING_COLUMNS_SQL} FROM active"
    )
    for group in LARGE_GROUPS:
        build_shares_sql = f"SELECT {group} AS part, count(*) / sum(count(*)) OVER () AS share FROM {{}} GROUP BY part".format
        join_sql = f"({build_shares_sql('result')}) drawn JOIN ({build_shares_sql('active')}) whole USING (part)"
        assert_no_rows(
            db, f"FROM {join_sql} WHERE abs(drawn.share - whole.share) > 0.02"
        )


def small_tuning_sample(spark, folder):
    return sampling.tuning_sample(spark, folder, size=1000)


@of(small_tuning_sample)
def test_small_sample_is_drawn_from_entire_table(db):
    assert fetch_one(db, "SELECT count(*), count(DISTINCT rating_id) FROM result") == (
        1000,
        1000,
    )
    assert_no_rows(
        db,
        f"SELECT {RATING_COLUMNS_SQL} FROM result EXCEPT SELECT {RATING_COLUMNS_SQL} FROM active",
    )
    assert (
        430
        < fetch_one(
            db,
            "SELECT count(*) FROM result WHERE rating_id > (SELECT median(rating_id) FROM active)",
        )
        < 570
    )


@of(sampling.ratings_holdout_split)
def test_holdout_split_assigns_20_percent_to_test_set(db):
    assert_same_rows(
        db,
        f"SELECT {RATING_COLUMNS_SQL} FROM result",
        f"SELECT {RATING_COLUMNS_SQL} FROM active",
    )
    n_test = math.ceil((n := fetch_one(db, "SELECT count(*) FROM active")) / 5)
    sizes = db.sql("SELECT subset, count(*) FROM result GROUP BY subset").fetchall()
    assert dict(sizes) == {"test": n_test, "train": n - n_test}
    assert_about_a_fifth_per_group(db, "subset = 'test'")


@of(sampling.ratings_shuffled_folds)
def test_folds_are_balanced(db):
    assert_same_rows(
        db,
        f"SELECT {RATING_COLUMNS_SQL} FROM result",
        f"SELECT {RATING_COLUMNS_SQL} FROM active",
    )
    sizes = db.sql(
        "SELECT fold, count(*) FROM result GROUP BY fold ORDER BY fold"
    ).fetchall()
    assert sizes == list(
        enumerate(chunk_sizes(fetch_one(db, "SELECT count(*) FROM active"), 5), 1)
    )
    for fold in range(1, 6):
        assert_about_a_fifth_per_group(db, f"fold = {fold}")


@of(sampling.ratings_quota_batches)
def test_batches_fill_their_quota_from_released_titles(db):
    chunks_sql = "SELECT anime_id, ntile(7) OVER (ORDER BY anime_id) AS chunk FROM stored_catalog"
    expected_sql = f"SELECT rating_id, anime_id, chunk FROM stored_ratings LEFT JOIN ({chunks_sql}) USING (anime_id)"
    assert_same_rows(db, "SELECT rating_id, anime_id, chunk FROM result", expected_sql)
    assert_no_rows(db, "FROM result WHERE batch < coalesce(chunk, 8)")
    assert [
        fetch_one(db, f"SELECT count(*) FROM result WHERE batch = {batch}")
        for batch in range(1, 8)
    ] == expected_batch_sizes(db)


@of(streams.stream_ratings_ingest)
def test_stream_appends_valid_lines_exactly_once_with_new_ids(db):
    valid_lines_sql = (
        f"WITH {RATED_LINES} FROM rated_lines SEMI JOIN stored_catalog USING (anime_id)"
    )
    assert_same_rows(db, "SELECT * EXCLUDE (rating_id) FROM result", valid_lines_sql)
    assert fetch_one(db, "SELECT count(*) - count(DISTINCT rating_id) FROM result") == 0
    assert fetch_one(db, "SELECT min(rating_id) FROM result") > fetch_one(
        db, "SELECT max(rating_id) FROM stored_ratings"
    )
