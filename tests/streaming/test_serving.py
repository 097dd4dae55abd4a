from datetime import UTC, datetime

from tastemill.operators.factors.model import FactorModel, FactorSettings
from tastemill.plans.training import save_recommender
from tastemill.sources.tables import SCHEMAS
from tastemill.streaming.serving import request_stream, serve_requests
from tests.support import collect_sorted

MODEL_PARAMETER_SCHEMA = "kind string, id bigint, bias double, factors array<double>"


def test_requests_are_served_exactly_once_by_pinned_model(
    spark, warehouse, frame, tmp_path
):
    requests_dir = str(tmp_path / "requests")

    def publish_model(movie_bias: float) -> None:
        params = [
            ("user", 1, 0.5, [2.0]),
            ("title", 1, 1.0, [0.0]),
            ("title", 2, movie_bias, [0.5]),
        ]
        save_recommender(
            warehouse,
            FactorModel(
                FactorSettings(n_factors=1), 6.0, frame(params, MODEL_PARAMETER_SCHEMA)
            ),
        )

    def submit_and_serve(*requests: tuple) -> None:
        rows = [
            (request_id, datetime(2024, 5, 1, tzinfo=UTC), *rest)
            for request_id, *rest in requests
        ]
        frame(rows, SCHEMAS["reco_requests"]).write.mode("append").parquet(requests_dir)
        serve_requests(warehouse, request_stream(spark, requests_dir))

    publish_model(movie_bias=0.25)
    submit_and_serve(
        (1, 1, None, None), (1, 1, None, None), (2, 99, 1, None), (3, 1, 0, None)
    )
    publish_model(movie_bias=2.0)
    submit_and_serve((1, 1, None, None), (4, 1, None, None), (5, 99, None, 7))
    assert collect_sorted(warehouse["request_answers"].read()) == [
        (1, 1, 1, 2, "title 2", 7.75),
        (2, 1, 99, 1, "title 1", 7),
        (4, 1, 1, 2, "title 2", 7.75),
        (5, 1, 99, 1, "title 1", 7),
    ]
