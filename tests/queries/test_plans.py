"""Check physical plan properties that affect performance at scale but are not visible in query results."""

import pytest

from tastemill.queries import feeds, profiling, sampling, text


@pytest.fixture
def plan_of(results, capsys):
    def explain(query) -> str:
        query(results.spark, results.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    """Count hash and range shuffles, ignoring repartitions that only increase the parallelism of a small input."""
    return plan.count("Arguments: hashpartitioning") + plan.count(
        "Arguments: rangepartitioning"
    )


def test_user_type_profile_prunes_columns_and_shuffles_partial_sums_once(plan_of):
    plan = plan_of(profiling.user_type_profile)
    assert "ReadSchema: struct<user_id:bigint,anime_id:bigint,rating:int>" in plan
    assert "ReadSchema: struct<anime_id:bigint,type:string,deleted:boolean>" in plan
    assert "In(type, " in plan
    assert "partial_sum" in plan
    assert count_shuffles(plan) == 1


def test_catalog_prepare_shuffles_each_feed_once_without_python_udfs(plan_of):
    plan = plan_of(feeds.catalog_prepare)
    assert count_shuffles(plan) == 2
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [feeds.csv_ratings_scan, sampling.ratings_shuffled_folds, text.synopsis_tokens],
)
def test_parsing_splitting_and_tokenising_do_not_shuffle(plan_of, job):
    plan = plan_of(job)
    assert count_shuffles(plan) == 0
    assert "SinglePartition" not in plan
