"""DuckDB reference SQL for the queries in :mod:`tastemill.queries.text` that do not train a model.

DuckDB also strips Unicode spacing marks and does not special-case the Greek final sigma, so results match only for
text without either.
"""

from tastemill.operators.corpus import SYNOPSIS_STOP_WORDS

_TOKENS = rf"""runs AS (
    SELECT anime_id,
        regexp_extract_all(strip_accents(regexp_replace(lower(synopsis), '[,.!?]', '', 'g')), '[\p{{L}}_]+') AS runs
    FROM stored_catalog
), tokens AS (
    SELECT * FROM (SELECT anime_id, generate_subscripts(runs, 1) AS position, unnest(runs) AS term FROM runs)
    WHERE length(term) BETWEEN 2 AND 15 AND NOT starts_with(term, '_')
        AND term NOT IN (SELECT word FROM stop_words) AND term NOT IN {SYNOPSIS_STOP_WORDS}
)"""

TOKEN_LISTS = f"""
WITH {_TOKENS}
SELECT anime_id, coalesce(list(term ORDER BY position) FILTER (term IS NOT NULL), []) AS tokens,
    count(term)::INT AS n_tokens
FROM stored_catalog LEFT JOIN tokens USING (anime_id) GROUP BY anime_id
"""

BAG_OF_WORDS = (
    f"WITH {_TOKENS} SELECT anime_id, term, count(*) AS n FROM tokens GROUP BY ALL"
)

WORD_FREQUENCIES = r"""
WITH words AS (
    SELECT regexp_replace(unnest(regexp_extract_all(lower(synopsis), '[\p{L}\p{N}_][\p{L}\p{N}_'']*')), '''s$', '')
        AS word
    FROM stored_catalog
), counts AS (
    SELECT word, count(*) AS n FROM words ANTI JOIN stop_words USING (word)
    WHERE NOT regexp_full_match(word, '\p{N}+') GROUP BY word
), merged AS (
    SELECT coalesce(singular.word, c.word) AS term, sum(c.n)::BIGINT AS n
    FROM counts c LEFT JOIN counts singular ON singular.word || 's' = c.word AND NOT ends_with(singular.word, 's')
    GROUP BY term
)
SELECT term, (row_number() OVER (ORDER BY n DESC, term))::INT AS place, n, n / max(n) OVER () AS weight
FROM merged QUALIFY place <= 5000
"""

_SCORED_PAIRS = r"""written AS (
    SELECT anime_id, generate_subscripts(words, 1) AS position, regexp_replace(unnest(words), '''s$', '') AS word
    FROM (SELECT *, regexp_extract_all(lower(synopsis), '[\p{L}\p{N}_][\p{L}\p{N}_'']*') AS words FROM stored_catalog)
), adjacent AS (
    SELECT word, lead(word) OVER (PARTITION BY anime_id ORDER BY position) AS next
    FROM written WHERE NOT regexp_full_match(word, '\p{N}+') QUALIFY word NOT IN (FROM stop_words)
), counts AS (
    SELECT word, count(*) AS n FROM adjacent GROUP BY 1
    UNION ALL SELECT word || ' ' || next, count(*) FROM adjacent
    WHERE next IS NOT NULL AND next NOT IN (FROM stop_words) GROUP BY 1
), named AS (
    SELECT c.word, coalesce(singular.word, c.word) AS term, (sum(c.n) OVER (PARTITION BY term))::BIGINT AS n
    FROM counts c LEFT JOIN counts singular ON singular.word || 's' = c.word AND NOT ends_with(singular.word, 's')
), tables AS (
    SELECT p.term, x.term AS first, y.term AS second, p.n AS c, x.n AS a, y.n AS b, (SELECT count(*) FROM adjacent) t
    FROM named p JOIN named x ON x.word = split_part(p.term, ' ', 1) JOIN named y ON y.word = split_part(p.term, ' ', 2)
    WHERE p.word = p.term
), scored AS (
    -- For a cell that exceeds its expectation by d, ln(O / E) is 2 atanh(d / (2 O - d)), which loses no digits near 0.
    SELECT *, IF(t IN (a, b), 0, 2 * list_sum([
        o[1] * 2 * atanh(o[2] / (2 * o[1] - o[2]))
        FOR o IN [[c, d], [a - c, -d], [b - c, -d], [t - a - b + c, d]] IF o[1] > 0
    ])) AS score
    FROM (SELECT *, c - a / t * b AS d FROM tables)
)"""

PAIR_SCORES = f"WITH {_SCORED_PAIRS} SELECT term, c AS n, score FROM scored"

WORDS_AND_PHRASES = f"""
WITH {_SCORED_PAIRS}, phrases AS (
    FROM scored WHERE score > 30
), terms AS (
    SELECT term, sum(n)::BIGINT AS n, max(score) AS score FROM (
        SELECT term, c AS n, score FROM phrases
        UNION ALL SELECT unnest([first, second]), -c, NULL FROM phrases
        UNION ALL SELECT term, n, NULL FROM named WHERE word = term AND NOT contains(term, ' ')
    ) GROUP BY term
)
SELECT term, (row_number() OVER (ORDER BY n DESC, term))::INT AS place, n, n / max(n) OVER () AS weight, score
FROM terms WHERE n > 0 QUALIFY place <= 5000
"""
