-- Each word's place in the byte order of its letter.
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
SELECT bucket, word, cnt, row_number() OVER (PARTITION BY bucket ORDER BY word) AS pos
FROM bucketed
