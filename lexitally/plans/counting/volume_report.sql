-- The number of rows left after each step of counting.
WITH lines AS (SELECT row_number() OVER () AS row_id, file_id, line FROM text_lines),
tokens AS (
    SELECT row_id, file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM lines
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]'))
SELECT
    (SELECT count(*) FROM lines) AS input_lines,
    (SELECT count(*) FROM tokens) AS tokens,
    count(*) AS kept_tokens,
    count(DISTINCT (row_id, word)) AS line_tally_rows,
    count(DISTINCT (file_id, word)) AS shard_tally_rows,
    count(DISTINCT word) AS distinct_words
FROM words
