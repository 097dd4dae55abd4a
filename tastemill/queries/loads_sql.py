"""DuckDB reference SQL for :mod:`tastemill.queries.loads`."""

from tastemill.queries.shared_sql import (
    PREPARED,
    RATED_LINES,
    build_final_catalog_ctes,
    extract_key_date_sql,
    build_type_profiles_sql,
)

_NEXT_ID = "(SELECT coalesce(max(rating_id), 0) FROM stored_ratings) + row_number() OVER (ORDER BY file_date, line_no)"

_LOAD_CTES = f"""{PREPARED}, {RATED_LINES}, {build_final_catalog_ctes("SELECT DISTINCT file_date FROM prepared")}, appended AS (
    SELECT * FROM rated_lines r
    WHERE anime_id IN (SELECT anime_id FROM stored_catalog)
        OR file_date >= (SELECT min(file_date) FROM accepted a WHERE a.anime_id = r.anime_id)
)"""

WAREHOUSE_COLUMNS = """
SELECT 'catalog' AS table_name,
    unnest(['anime_id', 'name', 'genre', 'type', 'episodes', 'synopsis', 'deleted']) AS column_name,
    unnest([1, 2, 3, 4, 5, 6, 7]) AS ordinal,
    unnest(['bigint', 'string', 'string', 'string', 'smallint', 'string', 'boolean']) AS data_type,
    unnest([true, true, true, true, false, true, true]) AS required,
    unnest([NULL, 150, 188, 11, NULL, NULL, NULL]) AS max_length,
    unnest([count(anime_id), count(name), count(genre), count(type), count(episodes), count(synopsis), count(deleted)])
        AS n_values
FROM stored_catalog
UNION ALL
SELECT 'ratings', unnest(['rating_id', 'user_id', 'anime_id', 'rating']), unnest([1, 2, 3, 4]),
    unnest(['bigint', 'bigint', 'bigint', 'int']), true, NULL,
    unnest([count(rating_id), count(user_id), count(anime_id), count(rating)])
FROM stored_ratings
"""

LOADED_CATALOG = f"WITH {_LOAD_CTES} SELECT * EXCLUDE (last_loaded) FROM final_catalog"

LOADED_RATINGS = f"""
WITH {RATED_LINES}
SELECT rating_id, user_id, anime_id, rating FROM stored_ratings
UNION ALL
SELECT {_NEXT_ID}, user_id, anime_id, rating FROM rated_lines SEMI JOIN stored_catalog USING (anime_id)
"""

RATINGS_APPENDED_DAILY = f"""
WITH {_LOAD_CTES}
SELECT {_NEXT_ID} AS rating_id, file_date, line_no, user_id, anime_id, rating, deleted AS title_deleted
FROM appended JOIN final_catalog USING (anime_id)
"""

DAILY_LOAD_SUMMARY = f"""
WITH {_LOAD_CTES}, counts AS (
    SELECT 'catalog' AS table_name, 'anime_with_synopsis' AS stem, file_date, count(*) AS n,
        (SELECT count(*) FROM accepted a WHERE a.file_date = p.file_date) AS n_accepted
    FROM prepared p GROUP BY file_date
    UNION ALL
    SELECT 'ratings', 'ratings', file_date, count(DISTINCT line_no),
        (SELECT count(*) FROM appended a WHERE a.file_date = f.file_date)
    FROM ratings_feed f GROUP BY file_date HAVING count(anime_id) > 0
)
SELECT table_name, stem || '_' || file_date || '.csv' AS file_name, file_date, n_accepted, n - n_accepted AS n_rejected
FROM counts
"""

REPLAYED_RATINGS = f"""
WITH {_LOAD_CTES}
SELECT (SELECT count(*) FROM appended) + {_NEXT_ID} AS rating_id, user_id, anime_id, rating, file_date, line_no
FROM rated_lines SEMI JOIN final_catalog USING (anime_id) ANTI JOIN appended USING (file_date, line_no)
"""

REFRESHED_PROFILES = f"""
WITH {_LOAD_CTES}, typed AS (
    SELECT user_id, type, rating
    FROM (FROM stored_ratings UNION ALL BY NAME FROM appended) JOIN final_catalog USING (anime_id) WHERE NOT deleted
)
{build_type_profiles_sql("typed")}
"""

FILE_LEDGER = f"""
WITH {PREPARED}, {RATED_LINES}, records AS (
    SELECT event_id, event_time, generate_subscripts(records, 1)::INT AS record_no,
        unnest(records).object_key AS object_key
    FROM (SELECT DISTINCT * FROM drop_events)
), named AS (
    SELECT *, row_number() OVER (ORDER BY event_time, event_id, record_no) AS turn,
        {extract_key_date_sql("anime_with_synopsis")} AS snapshot, coalesce(snapshot, {extract_key_date_sql("ratings")}) AS day
    FROM records
), filled AS (
    SELECT *, CASE WHEN snapshot IS NOT NULL THEN day IN (SELECT file_date FROM prepared)
        ELSE day IN (SELECT file_date FROM ratings_feed WHERE anime_id IS NOT NULL) END AS has_rows
    FROM named
), outcomes AS (
    SELECT *, CASE
        WHEN day IS NULL THEN 'ignored'
        WHEN NOT has_rows THEN 'empty'
        WHEN min(turn) OVER (PARTITION BY snapshot, day)
            > (SELECT min(turn) FROM filled newer WHERE newer.has_rows AND newer.snapshot > f.snapshot) THEN 'stale'
        WHEN turn > min(turn) OVER (PARTITION BY snapshot, day) THEN 'duplicate'
        ELSE 'applied' END AS outcome
    FROM filled f
), known AS (
    SELECT anime_id, min(turn) AS since FROM (
        SELECT anime_id, turn FROM accepted JOIN outcomes ON snapshot = file_date AND outcome = 'applied'
        UNION ALL SELECT anime_id, 0 FROM stored_catalog
    ) GROUP BY anime_id
), steps AS (
    SELECT snapshot AS file_date, row_number() OVER (ORDER BY turn) AS step
    FROM outcomes WHERE outcome = 'applied' AND snapshot IS NOT NULL
), listings AS (
    -- Within an unbroken run of listings, a title is live from its first accepted row on.
    SELECT *, step - row_number() OVER (PARTITION BY anime_id ORDER BY step) AS run FROM (
        SELECT anime_id, file_date, step, a.name IS NOT NULL AS taken
        FROM prepared JOIN steps USING (file_date) LEFT JOIN accepted a USING (file_date, anime_id)
        UNION ALL SELECT anime_id, NULL, 0, true FROM stored_catalog WHERE NOT deleted
    )
), live AS (
    SELECT file_date FROM listings QUALIFY bool_or(taken) OVER (PARTITION BY anime_id, run ORDER BY step)
)
SELECT event_id, record_no, object_key, outcome, CASE
    WHEN outcome != 'applied' THEN NULL
    WHEN snapshot IS NOT NULL THEN (SELECT count(*) FROM live WHERE file_date = day)
    ELSE (SELECT count(*) FROM rated_lines JOIN known USING (anime_id) WHERE file_date = day AND since < turn)
    END AS n_rows
FROM outcomes
"""
