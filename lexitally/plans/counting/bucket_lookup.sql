-- Each distinct word with its bucket.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]'))
SELECT DISTINCT word, CAST(strpos('mnopq', lower(left(word, 1))) - 1 AS INTEGER) AS bucket
FROM words
