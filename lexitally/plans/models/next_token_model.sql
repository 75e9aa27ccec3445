-- The three likeliest followers of each word, by interpolated Kneser-Ney.
WITH lines AS (
    SELECT row_number() OVER () AS row_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tokens
    FROM text_lines
),
placed AS MATERIALIZED (
    SELECT row_id, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS word FROM lines
),
steps AS (
    SELECT word, lead(word) OVER (PARTITION BY row_id ORDER BY pos) AS next_token FROM placed
),
pairs AS (
    SELECT
        word, next_token,
        count(*) AS cnt,
        sum(count(*)) OVER (PARTITION BY word) AS word_cnt,
        count(*) OVER (PARTITION BY word) * count(*) OVER (PARTITION BY next_token) AS variety,
        count(*) OVER () AS n_pairs
    FROM steps
    WHERE next_token IS NOT NULL
    GROUP BY word, next_token
)
SELECT
    word, next_token,
    CAST(row_number() OVER likeliest AS INTEGER) AS rank,
    (cnt - 0.75 + 0.75 * (variety / n_pairs)) / word_cnt AS probability
FROM pairs
WHERE regexp_matches(word, '^[m-qM-Q]')
WINDOW likeliest AS (PARTITION BY word ORDER BY 4 * n_pairs * cnt + 3 * variety DESC, next_token)
QUALIFY rank <= 3
