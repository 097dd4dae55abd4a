"""DuckDB reference SQL for :mod:`tastemill.queries.feeds`."""

from tastemill.queries.shared_sql import PREPARED, RATED_LINES

EXPORTED_SYNOPSES = """
SELECT DISTINCT file_date, line_no, mal_id, nullif(genres, '') AS genres, nullif(sypnopsis, '') AS sypnopsis
FROM synopsis_feed s SEMI JOIN catalog_feed c ON c.file_date = s.file_date AND c.anime_id = s.mal_id
"""

EXPORTED_RATINGS = """
SELECT file_date, user_id, anime_id, rating
FROM (SELECT DISTINCT * FROM ratings_feed) SEMI JOIN catalog_feed USING (file_date, anime_id)
"""

PREPARED_SNAPSHOTS = f"WITH {PREPARED} SELECT * EXCLUDE (bad_episodes) FROM prepared"

KEY_CHANGES = """
WITH listed AS (SELECT DISTINCT file_date, anime_id FROM catalog_feed WHERE anime_id IS NOT NULL),
days AS (
    SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS previous FROM (SELECT DISTINCT file_date FROM listed)
), live_before AS (
    SELECT d.file_date, anime_id FROM days d JOIN listed l ON l.file_date = d.previous
    UNION ALL SELECT file_date, anime_id FROM days JOIN stored_catalog ON previous IS NULL AND NOT deleted
)
SELECT file_date, anime_id, CASE
    WHEN l.anime_id IS NULL THEN 'delete'
    WHEN b.anime_id IS NOT NULL THEN 'update'
    WHEN anime_id IN (SELECT anime_id FROM stored_catalog) OR file_date > min(file_date) OVER (PARTITION BY anime_id)
        THEN 'revive'
    ELSE 'insert' END AS change
FROM listed l FULL JOIN live_before b USING (file_date, anime_id)
"""

CONSTRAINT_VIOLATIONS = f"""
WITH {PREPARED}, lines AS (SELECT DISTINCT file_date, line_no, anime_id FROM catalog_feed), faults AS (
    SELECT file_date, 'null_id' AS rule FROM lines WHERE anime_id IS NULL
    UNION ALL SELECT file_date, 'duplicate_id' FROM lines GROUP BY file_date, anime_id HAVING count(anime_id) > 1
    UNION ALL SELECT file_date, 'null_name' FROM prepared WHERE name IS NULL
    UNION ALL SELECT file_date, 'long_name' FROM prepared WHERE length(name) > 150
    UNION ALL SELECT file_date, 'long_genre' FROM prepared WHERE length(genre) > 188
    UNION ALL SELECT file_date, 'long_type' FROM prepared WHERE length(type) > 11
    UNION ALL SELECT file_date, 'bad_episodes' FROM prepared WHERE bad_episodes
), rules AS (
    SELECT file_date,
        unnest(['null_id', 'duplicate_id', 'null_name', 'long_name', 'long_genre', 'long_type', 'bad_episodes']) AS rule
    FROM (SELECT DISTINCT file_date FROM catalog_feed)
)
SELECT file_date, rule, count(faults.rule) AS violations
FROM rules LEFT JOIN faults USING (file_date, rule) GROUP BY ALL
"""

REJECTED_RATINGS = """
SELECT file_date, count(*) AS n_lines, sum(copies - 1)::BIGINT AS n_redelivered,
    count(*) FILTER (coalesce(rating, 0) <= 0) AS n_unrated,
    count(*) FILTER (rating > 0 AND deleted IS NULL) AS n_unknown_title,
    count(deleted) FILTER (rating > 0 AND user_id IS NULL) AS n_no_user,
    count(deleted) FILTER (rating > 0 AND user_id IS NOT NULL) AS n_accepted,
    count(deleted) FILTER (rating > 10 AND user_id IS NOT NULL) AS n_above_scale,
    count(user_id) FILTER (rating > 0 AND deleted) AS n_hidden
FROM (SELECT *, count(*) AS copies FROM ratings_feed GROUP BY ALL) LEFT JOIN stored_catalog USING (anime_id)
GROUP BY file_date
"""

AUDIT_FINDINGS = """
SELECT 'duplicate_title_id' AS rule, true AS blocking, count(*) AS violations
FROM (SELECT 1 FROM stored_catalog GROUP BY anime_id HAVING count(*) > 1)
UNION ALL SELECT 'duplicate_rating_id', true, count(*)
FROM (SELECT 1 FROM stored_ratings GROUP BY rating_id HAVING count(*) > 1)
UNION ALL SELECT 'long_name', true, count(*) FROM stored_catalog WHERE length(name) > 150
UNION ALL SELECT 'long_genre', true, count(*) FROM stored_catalog WHERE length(genre) > 188
UNION ALL SELECT 'long_type', true, count(*) FROM stored_catalog WHERE length(type) > 11
UNION ALL SELECT 'orphan_rating', true, count(*) FROM stored_ratings ANTI JOIN stored_catalog USING (anime_id)
UNION ALL SELECT 'off_scale_rating', false, count(*) FROM stored_ratings WHERE rating NOT BETWEEN 1 AND 10
UNION ALL SELECT 'repeated_pair', false, count(*)
FROM (SELECT 1 FROM stored_ratings GROUP BY user_id, anime_id HAVING count(*) > 1)
UNION ALL SELECT 'hidden_rating', false, count(*) FROM stored_ratings JOIN stored_catalog USING (anime_id) WHERE deleted
"""

SYNOPSIS_COVERAGE = f"""
WITH {PREPARED}
SELECT file_date, count(t.anime_id) AS n_titles, count(*) FILTER (s.anime_id IS NULL) AS n_no_row,
    count(t.anime_id) FILTER (s.anime_id IS NOT NULL AND text IS NULL) AS n_missing,
    count(t.anime_id) FILTER (contains(text, 'No synopsis')) AS n_placeholder,
    count(t.anime_id) FILTER (NOT contains(text, 'No synopsis')) AS n_usable,
    count(*) FILTER (t.anime_id IS NULL) AS n_orphans
FROM last_titles t FULL JOIN last_synopses s USING (file_date, anime_id) GROUP BY file_date
"""

EARLY_RATINGS = f"""
WITH {RATED_LINES}
SELECT *, (first_listed - file_date)::INT AS days_early
FROM rated_lines JOIN (SELECT anime_id, min(file_date) AS first_listed FROM catalog_feed GROUP BY ALL) USING (anime_id)
WHERE first_listed > file_date AND anime_id NOT IN (SELECT anime_id FROM stored_catalog)
"""

SOFT_DELETE_IMPACT = """
WITH newest AS (
    SELECT anime_id FROM catalog_feed WHERE anime_id IS NOT NULL QUALIFY file_date = max(file_date) OVER ()
)
SELECT anime_id, if(deleted, 'restored', 'hidden') AS effect, count(rating_id) AS n_ratings,
    count(DISTINCT user_id) AS n_users
FROM stored_catalog LEFT JOIN stored_ratings USING (anime_id)
WHERE EXISTS (FROM newest) AND deleted = (anime_id IN (FROM newest)) GROUP BY ALL
"""
