import pytest

from tastemill.operators import ratings, skew
from tastemill.operators.constraints import (
    CATALOG_TABLE,
    RATINGS_TABLE,
    ConstraintViolation,
    enforce_constraints,
)
from tastemill.operators.user_profiles import build_type_profiles
from tests.support import collect_sorted

RATING_SCHEMA = "user_id bigint, anime_id bigint, rating int"


@pytest.fixture(scope="module")
def catalog(frame):
    titles = [(1, "TV", False), (2, "OVA", True), (3, "tv", False), (4, "Music", False)]
    return frame(
        [
            (title, "", "", title_type, 1, "", deleted)
            for title, title_type, deleted in titles
        ],
        CATALOG_TABLE.schema,
    )


def test_validation_reports_first_matching_rejection_reason(frame, catalog):
    cases = {
        (1, 1, 100): None,
        (1, 2, 1): None,
        (None, 9, -1): "unrated",
        (1, 1, 0): "unrated",
        (1, 1, None): "unrated",
        (None, 9, 5): "unknown_title",
        (1, None, 5): "unknown_title",
        (None, 1, 5): "no_user",
    }
    validated_df = ratings.validate_ratings(frame(cases, RATING_SCHEMA), catalog)
    assert {tuple(row[:3]): row.reason for row in validated_df.collect()} == cases


def test_type_profiles_exclude_deleted_titles_and_match_types_exactly(frame, catalog):
    rows = [
        *[(1, 1, 1)] * 39,
        (1, 1, 2),
        (1, 4, 11),
        (1, 2, 9),
        (1, 3, 9),
        (2, 2, 9),
        (3, 9, 9),
    ]
    assert collect_sorted(build_type_profiles(frame(rows, RATING_SCHEMA), catalog)) == [
        (1, 41, 1.03, 0, 0, 0, 0, 11)
    ]


def test_to_ratings_schema_maps_arbitrary_columns(frame):
    rows = [(7, 2, 3.5), (7, 2, 3.5), (5, 1, 1.0), (None, 1, 2.0), (5, 2, None)]
    df = frame(rows, "who int, what int, stars double")
    assert collect_sorted(ratings.to_ratings_schema(df, "who", "what", "stars")) == [
        (1, 5, 1, 1.0),
        (2, 7, 2, 3.5),
        (3, 7, 2, 3.5),
    ]


def test_approx_matrix_size_deduplicates_users_across_types(spark):
    df = spark.range(30_000).selectExpr(
        "id % 10000 AS user_id", "id % 8 AS anime_id", "string(id div 15000) AS type"
    )
    actual = collect_sorted(ratings.approx_matrix_size(df, "type"))
    approx_count = pytest.approx(10_000, rel=0.03)
    assert actual == [
        ("all", "", 30_000, approx_count, 8, approx_count),
        ("type", "0", 15_000, approx_count, 8, approx_count),
        ("type", "1", 15_000, approx_count, 8, approx_count),
    ]


def test_constraints_are_enforced(frame, catalog):
    enforce_constraints(
        frame([(1, 1, 2, 5)], RATINGS_TABLE.schema), RATINGS_TABLE, catalog
    )
    invalid_df = frame(
        [(1, None, 1, 5), (1, 1, 9, 5), (2, 1, 9, 5)], RATINGS_TABLE.schema
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints(invalid_df, RATINGS_TABLE, catalog)
    for violation in (
        "'null_user_id': 1",
        "'duplicate_rating_id': 1",
        "'unknown_title': 2",
    ):
        assert violation in str(exc_info.value)


def test_large_ratings_input_is_partitioned_by_user_and_uses_shuffled_hash_join(
    frame, catalog, monkeypatch, capsys
):
    ratings_df = frame(
        [(i % 9 or None, i % 5, 1 + i % 10) for i in range(120)], RATING_SCHEMA
    )
    expected = set(build_type_profiles(ratings_df, catalog).collect())
    monkeypatch.setattr(skew, "MOST_ROWS_GROUPED_PER_TASK", 10)
    monkeypatch.setattr(skew, "MOST_KEYS_BROADCAST", 1)
    profiles_df = build_type_profiles(ratings_df, catalog)
    profiles_df.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out
    assert profiles_df.rdd.getNumPartitions() == 12
    assert set(profiles_df.collect()) == expected
