"""DuckDB reference SQL for :mod:`tastemill.queries.neighbours`, using self-joins on the ratings.

Run ``DISABLE_JOIN_REORDERING`` first, or the rating prediction queries need many gigabytes even for 60,000 ratings.
"""

from tastemill.queries.shared_sql import ACTIVE, round_ratio_half_even_sql

DISABLE_JOIN_REORDERING = "SET disabled_optimizers = 'join_order, build_side_probe_side, top_n_window_elimination'"

_PAIRS = f"""{ACTIVE}, pairs AS (
    SELECT user_id, anime_id, avg(rating) AS rating, md5(user_id || ':' || anime_id) AS shuffled
    FROM active GROUP BY user_id, anime_id
)"""

_HOLDOUT_FOLD = (
    "(row_number() OVER (ORDER BY shuffled) <= ceil(count(*) OVER () / 5))::INT"
)

_SIMILARITY_FORMULAS = {
    "msd": "1 / (1 + avg((x - y) * (x - y)))",
    "cosine": "coalesce(sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0), 0)",
}


def _build_similarity_sql(measures: list[str]) -> str:
    """Build the ``measure`` and ``similarity`` expressions, aggregating ratings ``x`` and ``y`` that share a ``via``."""
    formulas = ", ".join(_SIMILARITY_FORMULAS[name] for name in measures)
    return (
        f"unnest({measures}) AS measure, round(unnest([{formulas}]), 9) AS similarity"
    )


def _build_fold_ctes(
    subject_col: str, via_col: str, fold_expr: str, n_folds: int
) -> str:
    """Build the ``test`` and ``train`` CTEs for folds 1 to ``n_folds``."""
    return f"""{_PAIRS}, folded AS (SELECT {subject_col} AS subject, {via_col} AS via, rating, {fold_expr} AS own FROM pairs),
    test AS (SELECT own::INT AS fold, subject, via, rating FROM folded WHERE own > 0),
    train AS (FROM (SELECT unnest(generate_series(1, {n_folds}))::INT AS fold, * FROM folded) WHERE fold != own)"""


def _build_prediction_ctes(measures: list[str], ks: list[int]) -> str:
    """Build the ``estimates`` CTE (one prediction per ``test`` row, measure and k) and the ``errors`` CTE (RMSE).

    A neighbour must have ratings for both the target ``via`` key and one from the subject's training data. To keep
    the join small, candidates are generated from the less frequent key and then matched against the other.
    """
    return f"""means AS (SELECT fold, subject, avg(rating) AS mean FROM train GROUP BY ALL),
    raters AS (SELECT fold, via, count(*) AS degree, list(subject) AS subjects FROM train GROUP BY ALL),
    links AS (
        SELECT t.fold, t.subject, t.via, own.via AS own_via, own.rating AS x,
            if(of_own.degree < of_asked.degree, own.via, t.via) AS rarer
        FROM test t JOIN raters of_asked USING (fold, via)
        JOIN (train own JOIN raters of_own USING (fold, via)) USING (fold, subject)
    ), listed AS (
        SELECT l.*, unnest(subjects) AS neighbour FROM links l JOIN raters r ON r.fold = l.fold AND r.via = rarer
    ), shared AS (
        SELECT l.*, theirs.rating AS y FROM listed l
        SEMI JOIN train asked ON asked.fold = l.fold AND asked.subject = neighbour AND asked.via = l.via
        JOIN train theirs ON theirs.fold = l.fold AND theirs.subject = neighbour AND theirs.via = own_via
    ), alike AS (
        SELECT fold, subject, via, neighbour, {_build_similarity_sql(measures)}
        FROM shared GROUP BY fold, subject, via, neighbour
    ), nearest AS (
        SELECT *,
            row_number() OVER (PARTITION BY fold, subject, via, measure ORDER BY similarity DESC, neighbour) AS place
        FROM alike WHERE similarity > 0 QUALIFY place <= {max(ks)}
    ), ranked AS (
        SELECT * FROM nearest
        NATURAL JOIN (SELECT fold, subject AS neighbour, via, rating - mean AS deviation FROM train NATURAL JOIN means)
    ), shifts AS (
        SELECT fold, subject, via, measure, k, count(*) AS n, sum(similarity * deviation) / sum(similarity) AS shift
        FROM (SELECT *, unnest({ks}) AS k FROM ranked) WHERE place <= k GROUP BY ALL
    ), estimates AS (
        SELECT fold, subject, via, rating, measure, k, coalesce(n, 0)::INT AS n_neighbours,
            mean IS NULL OR rated IS NULL AS was_impossible,
            least(greatest(if(was_impossible, overall, mean), 1), 10) AS without_neighbours,
            least(greatest(if(was_impossible, overall, mean + coalesce(shift, 0)), 1), 10) AS estimate
        FROM (SELECT *, unnest({ks}) AS k FROM (SELECT *, unnest({measures}) AS measure FROM test))
        LEFT JOIN shifts USING (fold, subject, via, measure, k)
        LEFT JOIN means USING (fold, subject)
        LEFT JOIN (SELECT DISTINCT fold, via, true AS rated FROM train) USING (fold, via)
        LEFT JOIN (SELECT fold, avg(rating) AS overall FROM train GROUP BY fold) USING (fold)
    ), errors AS (
        SELECT fold, measure, k, count(*) AS n_test, count(*) FILTER (was_impossible) AS n_impossible,
            sqrt(avg(pow(estimate - rating, 2))) AS rmse
        FROM estimates GROUP BY ALL
    )"""


def _build_neighbours_query(
    subject_col: str, via_col: str, subject_filter: str = "true"
) -> str:
    return f"""
    WITH {_PAIRS}, train AS (SELECT {subject_col} AS subject, {via_col} AS via, rating FROM pairs),
    asking AS MATERIALIZED (FROM train WHERE {subject_filter}), shared AS (
        SELECT a.subject, b.subject AS neighbour, a.rating AS x, b.rating AS y
        FROM asking a JOIN train b USING (via) WHERE a.subject != b.subject
    ), alike AS (
        SELECT subject, neighbour, count(*) AS n_common, {_build_similarity_sql(["msd", "cosine"])}
        FROM shared GROUP BY subject, neighbour
    )
    SELECT subject AS {subject_col}, measure,
        (row_number() OVER (PARTITION BY subject, measure ORDER BY similarity DESC, neighbour))::INT AS place,
        neighbour AS neighbour_id, n_common, similarity
    FROM alike QUALIFY place <= 40"""


def _build_min_k_errors_query(subject_col: str, via_col: str) -> str:
    return f"""
    WITH {_build_fold_ctes(subject_col, via_col, "ntile(3) OVER (ORDER BY shuffled)", 3)},
    {_build_prediction_ctes(["msd", "cosine"], list(range(5, 101, 5)))}
    SELECT {subject_col == "user_id"} AS user_based, fold, measure, k, min_k,
        sqrt(avg(pow(if(n_neighbours >= min_k, estimate, without_neighbours) - rating, 2))) AS rmse
    FROM (SELECT *, unnest([1, 3, 5]) AS min_k FROM estimates) GROUP BY ALL"""


USER_NEIGHBOURS = _build_neighbours_query(
    "user_id", "anime_id", "subject IN (SELECT user_id FROM reco_requests)"
)

TITLE_NEIGHBOURS = _build_neighbours_query("anime_id", "user_id")

HOLDOUT_PREDICTIONS = f"""
WITH {_build_fold_ctes("user_id", "anime_id", _HOLDOUT_FOLD, 1)}, {_build_prediction_ctes(["msd"], [40])}
SELECT subject AS user_id, via AS anime_id, rating, estimate, n_neighbours, was_impossible FROM estimates
"""

TITLE_BASED_ERRORS = f"""
WITH {_build_fold_ctes("anime_id", "user_id", _HOLDOUT_FOLD, 1)}, {_build_prediction_ctes(["msd", "cosine"], [40])}
SELECT measure, n_test, n_impossible, rmse FROM errors
"""

FOLD_ERRORS = f"""
WITH {_build_fold_ctes("user_id", "anime_id", "ntile(5) OVER (ORDER BY shuffled)", 5)}, {_build_prediction_ctes(["msd"], [40])}
SELECT fold, n_test, n_impossible, rmse FROM errors
"""

GRID_ERRORS = f"""
WITH {_build_fold_ctes("user_id", "anime_id", "ntile(3) OVER (ORDER BY shuffled)", 3)},
{_build_prediction_ctes(["msd", "cosine"], list(range(5, 101, 5)))}
SELECT measure, k, avg(rmse) AS mean_rmse,
    row_number() OVER (ORDER BY round(avg(rmse), 9), k, measure DESC) = 1 AS is_best
FROM errors GROUP BY measure, k
"""

FULL_GRID_ERRORS = f"""
SELECT user_based, measure, k, min_k, avg(rmse) AS mean_rmse,
    row_number() OVER (ORDER BY round(avg(rmse), 9), k, min_k, measure DESC, user_based DESC) = 1 AS is_best
FROM (({_build_min_k_errors_query("user_id", "anime_id")}) UNION ALL ({_build_min_k_errors_query("anime_id", "user_id")}))
GROUP BY user_based, measure, k, min_k
"""

ERROR_CURVES = f"""
WITH grid AS ({GRID_ERRORS})
SELECT 'k' AS parameter, k::VARCHAR AS setting, mean_rmse, is_best
FROM grid WHERE measure = (SELECT measure FROM grid WHERE is_best)
UNION ALL SELECT 'measure', measure, mean_rmse, is_best FROM grid WHERE k = (SELECT k FROM grid WHERE is_best)
"""

NEIGHBOUR_LISTS = f"""
WITH {_PAIRS}, train AS (SELECT 1 AS fold, user_id AS subject, anime_id AS via, rating FROM pairs), test AS (
    SELECT *, NULL::DOUBLE AS rating FROM (
        SELECT fold, subject, unnest((SELECT list(DISTINCT via) FROM train)) AS via
        FROM (SELECT DISTINCT fold, subject FROM train WHERE subject IN (SELECT user_id FROM reco_requests))
    ) ANTI JOIN train USING (subject, via)
), {_build_prediction_ctes(["msd"], [40])}, passing AS (
    SELECT request_id, user_id, via AS anime_id, num_recos,
        {round_ratio_half_even_sql("round(estimate * 1e9)::BIGINT", "1000000000")} AS rating
    FROM reco_requests JOIN estimates ON subject = user_id WHERE round(estimate, 9) >= coalesce(rating_threshold, 6)
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY rating DESC, anime_id))::INT AS place,
    user_id, anime_id, name AS anime_name, rating
FROM passing JOIN stored_catalog USING (anime_id) QUALIFY place <= coalesce(num_recos, 10)
"""
