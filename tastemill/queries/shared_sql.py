"""DuckDB SQL fragments shared by the ``*_sql`` modules. They favour readability over performance."""

from __future__ import annotations

from tastemill.functions.cleaning import MISSING_MARKERS
from tastemill.operators.user_profiles import PROFILE_COLUMNS, PROFILE_TYPES

ACTIVE = """active AS (
    SELECT r.*, c.genre, c.type, c.episodes FROM stored_ratings r JOIN stored_catalog c USING (anime_id)
    WHERE NOT c.deleted
)"""

RATED_LINES = "rated_lines AS (SELECT DISTINCT * FROM ratings_feed WHERE user_id IS NOT NULL AND rating > 0)"


def nullify_missing_sql(column: str) -> str:
    """Return SQL that replaces missing-value markers in a column with null."""
    return f"CASE WHEN {column} NOT IN {MISSING_MARKERS} THEN {column} END"


def decode_entities_sql(text: str) -> str:
    """Return SQL that applies the catalog's HTML entity replacements and strips apostrophes."""
    return f"""replace(replace(replace(replace(replace(
        {text}, '&amp;', '&'), '&gt', '>'), '&#039;', ''), '&quot;', '"'), '''', '')"""


def round_ratio_half_even_sql(total: str, count: str) -> str:
    """Return SQL for the ratio of two non-negative integers, rounded half to even to two decimal places."""
    quotient = f"((100 * {total}) // {count})"
    remainder = f"((100 * {total}) % {count})"
    return f"({quotient} + (2 * {remainder} > {count} OR (2 * {remainder} = {count} AND {quotient} % 2 = 1))::INT) / 100"


def build_type_profiles_sql(ratings: str) -> str:
    """Return SQL for each user's mean rating per title type, given ``(user_id, type, rating)`` rows."""
    means = ", ".join(
        f"""coalesce(sign(sum(rating) FILTER (type = '{title_type}')) * (
            (200 * abs(sum(rating) FILTER (type = '{title_type}')) + count(*) FILTER (type = '{title_type}'))
            // nullif(2 * count(*) FILTER (type = '{title_type}'), 0)) / 100, 0) AS {column}"""
        for title_type, column in zip(PROFILE_TYPES, PROFILE_COLUMNS, strict=True)
    )
    return f"""
        SELECT user_id, count(*) AS n_ratings, {means} FROM {ratings} WHERE type IN {PROFILE_TYPES} GROUP BY user_id"""


def boxes(table: str, by: str, scale: int = 1) -> str:
    """Return SQL for box plot statistics of ``(*by, x)``. ``x`` is in integer units of 1/``scale`` for exact fences."""
    within_fences = (
        "x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1])"
    )
    return f"""
        SELECT {by}, count(*) AS n, q[1] / {scale} AS q1, q[2] / {scale} AS median, q[3] / {scale} AS q3,
            min(x) FILTER ({within_fences}) / {scale} AS whisker_lo, max(x) FILTER ({within_fences}) / {scale} AS whisker_hi,
            count(*) FILTER (NOT {within_fences}) AS n_outliers
        FROM {table} JOIN (SELECT {by}, quantile_cont(x::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM {table} GROUP BY ALL)
        USING ({by}) WHERE x IS NOT NULL GROUP BY {by}, q"""


def unpivot_box_stats_sql(table: str) -> str:
    """Return SQL that unpivots box plot statistics to long format."""
    measures = "n, q1, median, q3, whisker_lo, whisker_hi, n_outliers"
    return f"(UNPIVOT ({table}) ON {measures} INTO NAME measure VALUE figure)"


def extract_key_date_sql(stem: str) -> str:
    """Return SQL that extracts the date from an ``object_key`` with the given file stem, or null if none matches."""
    return rf"try_cast(regexp_extract(object_key, '/{stem}_(\d{{4}}-\d\d-\d\d)\.csv$', 1) AS DATE)"


PREPARED = rf"""
last_titles AS (
    SELECT file_date, anime_id, {nullify_missing_sql("name")} AS name, {nullify_missing_sql("genre")} AS genre,
        {nullify_missing_sql("type")} AS type, {nullify_missing_sql("episodes")} AS raw_episodes
    FROM catalog_feed WHERE anime_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_date, anime_id ORDER BY line_no DESC) = 1
), last_synopses AS (
    SELECT file_date, mal_id AS anime_id, {nullify_missing_sql("genres")} AS genres, {nullify_missing_sql("sypnopsis")} AS text
    FROM synopsis_feed WHERE mal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_date, mal_id ORDER BY line_no DESC) = 1
), prepared AS (
    SELECT file_date, anime_id, {decode_entities_sql("name")} AS name,
        {decode_entities_sql("coalesce(nullif(coalesce(genre, genres), 'Unknown'), '')")} AS genre,
        coalesce(type, '') AS type,
        try_cast(regexp_extract(raw_episodes, '^([0-9]+)(\.0)?$', 1) AS SMALLINT) AS episodes,
        {decode_entities_sql("CASE WHEN NOT contains(text, 'No synopsis') THEN text ELSE '' END")} AS synopsis,
        episodes IS NULL AND coalesce(raw_episodes != 'Unknown', false) AS bad_episodes
    FROM last_titles LEFT JOIN last_synopses USING (file_date, anime_id)
), accepted AS (
    SELECT * EXCLUDE (bad_episodes) FROM prepared
    WHERE length(name) <= 150 AND length(genre) <= 188 AND length(type) <= 11 AND NOT bad_episodes
)"""


def build_final_catalog_ctes(applied_dates: str) -> str:
    """Return CTEs for the catalog after applying the given dates' snapshots, computed per title rather than per day.

    Each title takes the values of its latest accepted row, and is marked deleted if any later snapshot omits it.
    """
    return f"""applied AS ({applied_dates}), latest AS (
        SELECT * FROM (
            SELECT *, false AS deleted FROM accepted SEMI JOIN applied USING (file_date)
            UNION ALL BY NAME SELECT * FROM stored_catalog
        ) QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY file_date DESC NULLS LAST) = 1
    ), final_catalog AS (
        SELECT anime_id, name, genre, type, episodes, synopsis,
            deleted OR (SELECT count(*) FROM applied a WHERE a.file_date > coalesce(l.file_date, '-infinity')) > (
                SELECT count(*) FROM prepared p SEMI JOIN applied USING (file_date)
                WHERE p.anime_id = l.anime_id AND p.file_date > coalesce(l.file_date, '-infinity')
            ) AS deleted,
            file_date AS last_loaded
        FROM latest l
    )"""
