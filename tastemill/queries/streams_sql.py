"""DuckDB reference SQL for the output tables of :mod:`tastemill.queries.streams`, written as batch queries."""

from tastemill.queries.shared_sql import (
    PREPARED,
    RATED_LINES,
    build_final_catalog_ctes,
    extract_key_date_sql,
    build_type_profiles_sql,
)

_IN_ORDER_SNAPSHOT_DATES = f"""
    SELECT {extract_key_date_sql("anime_with_synopsis")} AS file_date, min(event_time) AS arrival
    FROM (SELECT event_time, unnest(records).object_key AS object_key FROM drop_events)
    WHERE file_date IN (SELECT file_date FROM prepared) GROUP BY file_date
    QUALIFY file_date = max(file_date) OVER (ORDER BY arrival, file_date)
"""

SYNCED_CATALOG = f"WITH {PREPARED}, {build_final_catalog_ctes(_IN_ORDER_SNAPSHOT_DATES)} SELECT * FROM final_catalog"

STREAMED_PROFILES = f"""
WITH {RATED_LINES}, typed AS (
    SELECT user_id, type, rating
    FROM (FROM stored_ratings UNION ALL BY NAME FROM rated_lines) JOIN stored_catalog USING (anime_id) WHERE NOT deleted
)
{build_type_profiles_sql("typed")}
"""

RATING_DISTRIBUTION = f"""
WITH {RATED_LINES}
SELECT file_date, type, rating, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY file_date, type) AS share
FROM rated_lines JOIN stored_catalog USING (anime_id) WHERE NOT deleted GROUP BY file_date, type, rating
"""
