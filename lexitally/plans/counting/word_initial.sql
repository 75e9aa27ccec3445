-- Each distinct token with its lower-cased initial.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
)
SELECT DISTINCT word, lower(left(word, 1)) AS initial FROM tokens
