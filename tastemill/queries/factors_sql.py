"""DuckDB reference SQL for the only query in :mod:`tastemill.queries.factors` without random initialization."""

from tastemill.queries.shared_sql import ACTIVE

_SWEEP_CTES = ", ".join(f"""titles_{sweep} AS MATERIALIZED (
        SELECT anime_id, count(*) AS n, sum(residual - bias) / (1.08 * count(*)) AS bias
        FROM centred JOIN users_{sweep - 1} USING (user_id) GROUP BY anime_id
    ), users_{sweep} AS MATERIALIZED (
        SELECT user_id, count(*) AS n, sum(residual - bias) / (1.08 * count(*)) AS bias
        FROM centred JOIN titles_{sweep} USING (anime_id) GROUP BY user_id
    )""" for sweep in range(1, 11))

BIAS_BASELINES = f"""
WITH {ACTIVE}, centred AS (SELECT user_id, anime_id, rating - avg(rating) OVER () AS residual FROM active),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM active), {_SWEEP_CTES}
SELECT 'user' AS kind, user_id AS id, n AS n_ratings, bias + (SELECT avg(rating) FROM active) AS baseline FROM users_10
UNION ALL SELECT 'title', anime_id, n, bias + (SELECT avg(rating) FROM active) FROM titles_10
"""
