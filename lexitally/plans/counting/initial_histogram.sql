-- Occurrences and vocabulary by initial.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word),
initials AS (SELECT lower(left(word, 1)) AS initial, cnt FROM counts)
SELECT
    initial,
    CAST(nullif(strpos('mnopq', initial), 0) - 1 AS INTEGER) AS bucket,
    CAST(sum(cnt) AS BIGINT) AS n_tokens,
    count(*) AS n_distinct,
    max(cnt) AS top_cnt,
    sum(cnt) / (SELECT count(*) FROM tokens) AS share
FROM initials
GROUP BY initial
