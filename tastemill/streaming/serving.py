"""Serve recommendations for a stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.operators.ranking import top_k
from tastemill.plans.recommendations import scored_lists
from tastemill.plans.training import MODEL_TABLE, load_recommender
from tastemill.runtime import store
from tastemill.sources.tables import SCHEMAS
from tastemill.sources.warehouse import Warehouse
from tastemill.streaming.runner import file_stream, run_stream

RESPONSE_SCHEMA = "request_id bigint, place int, user_id bigint, anime_id bigint, anime_name string, rating double"


def request_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream requests from the Parquet files arriving in ``folder``."""
    return (
        file_stream(spark, files_per_batch)
        .schema(SCHEMAS["reco_requests"])
        .parquet(folder)
    )


def serve_requests(
    warehouse: Warehouse,
    requests_df: DataFrame,
    table_name: str = "request_answers",
    model_name: str = MODEL_TABLE,
    every: str | None = None,
) -> StreamingQuery:
    """Append exactly one scored list per request to ``table_name``, even for late or duplicate requests.

    The table is pinned to the model version that was current when it was created, so responses stay comparable
    across restarts and retraining. Write to a new table to switch models.
    """
    responses = warehouse[table_name].create_if_absent(
        RESPONSE_SCHEMA, model_version=warehouse[model_name].version()
    )
    model = load_recommender(warehouse, model_name, responses.fact("model_version"))

    def serve_batch(batch_df: DataFrame, _: int) -> None:
        deduped_df = top_k(batch_df, ["request_id"], batch_df.columns, 1).drop("place")
        deduped_df, metrics = store(
            deduped_df,
            ids=F.expr(
                "array(coalesce(min(request_id), 0), coalesce(max(request_id), 0))"
            ),
        )
        # Each commit records its min and max request ID, so skip commits that cannot overlap this batch.
        min_id, max_id = id_range = metrics["ids"]
        commit_ranges = (
            (commit, *commit.facts.get("ids", id_range))
            for commit in responses.current()
        )
        existing_df = responses.read(
            [
                commit
                for commit, low, high in commit_ranges
                if low <= max_id and min_id <= high
            ]
        )
        new_requests_df, metrics = store(
            deduped_df.join(existing_df.filter("place = 1"), "request_id", "left_anti")
        )
        if metrics["n_rows"]:
            scored_df = scored_lists(
                model,
                new_requests_df,
                warehouse["catalog"].read(),
                warehouse["ratings"].read(),
            )
            responses.append(scored_df, ids=id_range)

    return run_stream(requests_df, serve_batch, responses, "requests", every)
