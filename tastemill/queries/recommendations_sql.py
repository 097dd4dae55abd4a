"""DuckDB reference SQL for the queries in :mod:`tastemill.queries.recommendations` that do not need a model."""

from tastemill.queries.shared_sql import ACTIVE, round_ratio_half_even_sql

UNSEEN_TITLES = """
SELECT user_id, anime_id, name AS anime_name
FROM (SELECT DISTINCT user_id FROM reco_requests) JOIN stored_catalog ON NOT deleted
ANTI JOIN stored_ratings USING (user_id, anime_id)
"""

TOP_LIKED = f"""
WITH {ACTIVE}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, anime_id, rating_id))::INT AS place,
    rating_id, anime_id, rating
FROM active WHERE rating >= 6 QUALIFY place <= 10
"""

BEST_RATED_UNSEEN = f"""
WITH {ACTIVE}, scores AS (
    SELECT anime_id, avg(rating) AS mean, least({round_ratio_half_even_sql("sum(rating)", "count(*)")}, 10) AS rating
    FROM active GROUP BY anime_id
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, anime_id))::INT AS place,
    anime_id, name AS anime_name, rating
FROM (SELECT DISTINCT user_id FROM stored_ratings) JOIN scores ON mean >= 6
ANTI JOIN stored_ratings USING (user_id, anime_id) JOIN stored_catalog USING (anime_id)
QUALIFY place <= 10
"""
