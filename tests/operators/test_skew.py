import pytest
from pyspark.sql import functions as F

from tastemill.operators.skew import (
    explode_salts,
    isolated_lookup,
    salt_count,
    assign_salt,
    lookup,
)
from tests.support import collect_sorted


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize(("match_nulls", "for_null"), [(False, None), (True, "none")])
def test_lookup_preserves_column_order_and_is_null_safe_only_when_enabled(
    frame, key_type, match_nulls, for_null
):
    df = frame([("a", -(2**63)), ("b", None), ("c", 3)], "name string, key bigint")
    lookup_df = frame([(-(2**63), "least"), (None, "none")], "key bigint, value string")
    df, lookup_df = (
        side.withColumn("key", F.col("key").cast(key_type)) for side in (df, lookup_df)
    )
    joined_df = lookup(df, lookup_df, "key", "left", match_nulls)
    assert joined_df.columns == ["name", "key", "value"]
    assert collect_sorted(joined_df, "name", "value") == [
        ("a", "least"),
        ("b", for_null),
        ("c", None),
    ]


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_aqe_skew_join_applies_even_between_aggregations_on_join_key(
    spark, capsys, key_type
):
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    key_expr = f"{key_type}(IF(id % 3 = 0, 0, id % 500)) AS key"
    skewed_df = session.range(0, 60_000, numPartitions=6).selectExpr("id", key_expr)
    isolated_join_df = (
        isolated_lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.expr("sum(id / count)"))
    )
    plain_join_df = lookup(
        skewed_df, session.range(500).selectExpr(f"{key_type}(id) AS key"), "key"
    ).agg(F.sum("id"))
    for joined_df, n_rows in ((isolated_join_df, 500), (plain_join_df, 1)):
        assert len(joined_df.collect()) == n_rows
        joined_df.explain()
        assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("join", [lookup, isolated_lookup])
def test_title_filter_is_pushed_down_to_ratings_scan(spark, tmp_path, capsys, join):
    spark.range(100).selectExpr("id AS user_id", "id AS anime_id").write.parquet(
        str(tmp_path / "ratings")
    )
    titles_df = spark.range(100).toDF("anime_id").filter("anime_id = 77")
    join(spark.read.parquet(str(tmp_path / "ratings")), titles_df, "anime_id").explain(
        "formatted"
    )
    assert "EqualTo(anime_id,77)" in capsys.readouterr().out


def test_salted_join_matches_each_row_exactly_once(spark):
    df = spark.range(100).withColumn("lanes", salt_count("100", 30))
    salted_df = df.withColumn("lane", assign_salt(F.col("lanes"), "id"))
    replicated_df = (
        df.select("lanes")
        .distinct()
        .select(explode_salts(F.col("lanes")).alias("lane"))
    )
    joined_rows = collect_sorted(salted_df.join(replicated_df, "lane"), "id", "lane")
    assert [row_id for row_id, _ in joined_rows] == list(range(100))
    assert {salt for _, salt in joined_rows} == {0, 1, 2, 3}
