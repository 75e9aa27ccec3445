-- All words by falling count, with the share of the text covered so far.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
counts AS (SELECT word, count(*) AS cnt FROM words GROUP BY word)
SELECT
    word, cnt,
    row_number() OVER ranked AS rank,
    CAST(sum(cnt) OVER ranked AS BIGINT) AS running_cnt,
    sum(cnt) OVER ranked / sum(cnt) OVER () AS coverage
FROM counts
WINDOW ranked AS (ORDER BY cnt DESC, word)
