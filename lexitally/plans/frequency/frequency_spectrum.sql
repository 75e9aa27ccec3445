-- How many words of each letter have each count, and how many at least that.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
counts AS (SELECT word, count(*) AS cnt FROM words GROUP BY word),
bucketed AS (
    SELECT CAST(strpos('mnopq', lower(left(word, 1))) - 1 AS INTEGER) AS bucket, word, cnt
    FROM counts
)
SELECT
    bucket, cnt,
    count(*) AS n_words,
    CAST(sum(count(*)) OVER downwards AS BIGINT) AS words_kept,
    CAST(sum(sum(cnt)) OVER downwards AS BIGINT) AS occurrences_kept
FROM bucketed
GROUP BY bucket, cnt
WINDOW downwards AS (PARTITION BY bucket ORDER BY cnt DESC)
