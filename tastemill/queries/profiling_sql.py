"""DuckDB reference SQL for :mod:`tastemill.queries.profiling`."""

from tastemill.queries.shared_sql import (
    ACTIVE,
    unpivot_box_stats_sql,
    boxes,
    round_ratio_half_even_sql,
    build_type_profiles_sql,
)

ACTIVE_RATINGS = f"WITH {ACTIVE} SELECT * FROM active"

TYPE_PROFILES = f"WITH {ACTIVE} SELECT * EXCLUDE (n_ratings) FROM ({build_type_profiles_sql('active')})"

HISTOGRAMS = f"""
WITH {ACTIVE}, observed AS (
    SELECT 'rating' AS variable, 10 AS bins, rating::DOUBLE AS x FROM active
    UNION ALL SELECT 'episodes', 50, episodes FROM active WHERE episodes IS NOT NULL
), ranges AS (
    SELECT variable, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM observed GROUP BY ALL
), counts AS (
    SELECT variable, least(floor((x - low) * bins / (high - low)) + 1, bins)::INT AS bin, count(*) AS n
    FROM observed JOIN ranges USING (variable, bins) GROUP BY ALL
)
SELECT variable, bin, low + (high - low) * (bin - 1) / bins AS lo, low + (high - low) * bin / bins AS hi,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(generate_series(1, bins))::INT AS bin FROM ranges) LEFT JOIN counts USING (variable, bin)
"""

CATEGORY_SHARES = f"""
WITH {ACTIVE}, counts AS (
    SELECT variable, category, count(*) AS n, (SELECT count(*) FROM active) AS total
    FROM (UNPIVOT active ON type, genre, episodes::VARCHAR INTO NAME variable VALUE category)
    GROUP BY variable, category
)
SELECT variable, category, n, {round_ratio_half_even_sql("100 * n", "total")} AS pct FROM counts
"""

EPISODES_BOX = f"""
WITH {ACTIVE}, observed AS (SELECT 'episodes' AS variable, episodes AS x FROM active) {boxes("observed", "variable")}
"""

RATING_BOXES = f"WITH {ACTIVE}, observed AS (SELECT type, rating AS x FROM active) {boxes('observed', 'type')}"

SCATTER_COUNTS = f"""
WITH {ACTIVE}
SELECT variable, x, rating, count(*) AS n
FROM (UNPIVOT active ON type, episodes::VARCHAR INTO NAME variable VALUE x) GROUP BY ALL
"""

CORRELATIONS = f"WITH {ACTIVE} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS var_a, '{b}' AS var_b, regr_count({a}, {b})::BIGINT AS n, nullif(corr({a}, {b}), 'nan') AS r
    FROM active"""
    for a in ("episodes", "rating")
    for b in ("episodes", "rating")
)

PROFILE_REPORT = f"""
SELECT 'histogram' AS section, variable, bin::VARCHAR AS label, 'n' AS measure, n::DOUBLE AS figure FROM ({HISTOGRAMS})
UNION ALL SELECT 'share', variable, category, 'pct', pct FROM ({CATEGORY_SHARES}) WHERE variable = 'type'
UNION ALL SELECT 'box', 'episodes', '', measure, figure FROM {unpivot_box_stats_sql(EPISODES_BOX)}
UNION ALL SELECT 'box', 'rating', type, measure, figure FROM {unpivot_box_stats_sql(RATING_BOXES)}
UNION ALL SELECT 'scatter', variable, x, rating::VARCHAR, n FROM ({SCATTER_COUNTS})
UNION ALL SELECT 'correlation', var_a, var_b, 'r', r FROM ({CORRELATIONS})
"""
