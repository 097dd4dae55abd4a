"""DuckDB reference SQL for the non-random queries in :mod:`tastemill.queries.sampling`."""

from tastemill.queries.shared_sql import ACTIVE

EQUAL_CHUNKS = """
SELECT rating_id, row_number() OVER by_key AS row_no, (ntile(7) OVER by_key)::INT AS chunk
FROM stored_ratings WINDOW by_key AS (ORDER BY rating_id)
"""

CUMULATIVE_SNAPSHOTS = """
SELECT DATE '2024-05-01' + unnest(range(chunk - 1, 7))::INT AS snapshot_date, anime_id, chunk, name,
    synopsis != '' AS has_synopsis
FROM (SELECT *, (ntile(7) OVER (ORDER BY anime_id))::INT AS chunk FROM stored_catalog)
"""

RATING_MATRIX = f"""
WITH {ACTIVE}
SELECT user_id, anime_id, (dense_rank() OVER (ORDER BY user_id) - 1)::INT AS user_index,
    (dense_rank() OVER (ORDER BY anime_id) - 1)::INT AS title_index, avg(rating) AS rating, count(*) AS n_ratings
FROM active GROUP BY user_id, anime_id
"""
