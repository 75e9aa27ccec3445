-- Recurring phrases of two and three tokens that start with a word.
WITH lines AS (
    SELECT row_number() OVER () AS row_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tokens
    FROM text_lines
),
placed AS MATERIALIZED (
    SELECT row_id, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS word FROM lines
),
runs AS (
    SELECT
        word || ' ' || lead(word, 1) OVER onwards AS pair,
        lead(word, 2) OVER onwards AS third
    FROM placed
    WINDOW onwards AS (PARTITION BY row_id ORDER BY pos)
),
phrases AS (
    SELECT pair AS phrase, 2 AS n_tokens FROM runs
    UNION ALL SELECT pair || ' ' || third, 3 FROM runs
)
SELECT
    phrase, n_tokens,
    CAST(strpos('mnopq', lower(left(phrase, 1))) - 1 AS INTEGER) AS bucket,
    count(*) AS cnt
FROM phrases
WHERE regexp_matches(phrase, '^[m-qM-Q]')
GROUP BY phrase, n_tokens
HAVING cnt >= 2
