-- The three commonest words per letter in every six hours of writing.
WITH messages AS (SELECT DISTINCT * FROM line_feed),
tokens AS (
    SELECT written_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM messages
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
windowed AS (
    SELECT
        date_trunc('hour', make_timestamp(epoch_us(written_at)))
            - to_hours(unnest(range(6))) AS window_start,
        CAST(strpos('mnopq', lower(left(word, 1))) - 1 AS INTEGER) AS bucket,
        word
    FROM words
    WHERE written_at IS NOT NULL
),
counts AS (SELECT *, count(*) AS cnt FROM windowed GROUP BY ALL)
SELECT
    window_start, bucket, word,
    CAST(
        row_number() OVER (PARTITION BY window_start, bucket ORDER BY cnt DESC, word) AS INTEGER
    ) AS rank,
    cnt
FROM counts
QUALIFY rank <= 3
