-- Occurrences, lines and files of each watched word.
WITH lines AS (SELECT row_number() OVER () AS row_id, file_id, line FROM text_lines),
tokens AS (
    SELECT row_id, file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM lines
),
watched AS (
    SELECT DISTINCT entry FROM word_lists WHERE list_name = 'watch' AND entry IS NOT NULL
)
SELECT
    entry,
    count(word) AS cnt,
    count(DISTINCT row_id) AS n_lines,
    count(DISTINCT file_id) AS n_files
FROM watched LEFT JOIN tokens ON word = entry
GROUP BY entry
