-- Occurrences, words and files by source and letter, with subtotals.
WITH tokens AS (
    SELECT source, file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines LEFT JOIN text_files USING (file_id)
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
bucketed AS (
    SELECT *, CAST(strpos('mnopq', lower(left(word, 1))) - 1 AS INTEGER) AS bucket FROM words
)
SELECT
    ['source_letter', 'source', 'letter', 'total'][grouping(source, bucket) + 1] AS level,
    source, bucket,
    count(*) AS cnt,
    count(DISTINCT word) AS n_words,
    count(DISTINCT file_id) AS n_files
FROM bucketed
GROUP BY CUBE (source, bucket)
HAVING count(*) > 0
