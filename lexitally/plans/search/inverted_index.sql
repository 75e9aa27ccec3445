-- Each word's files and counts, in blocks of 128.
WITH tokens AS (
    SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
tally AS (SELECT file_id, word, count(*) AS cnt FROM words GROUP BY file_id, word),
postings AS (
    SELECT *, (row_number() OVER (PARTITION BY word ORDER BY file_id) - 1) // 128 AS block_no
    FROM tally
)
SELECT
    word,
    CAST(block_no AS INTEGER) AS block_no,
    CAST(strpos('mnopq', lower(left(word, 1))) - 1 AS INTEGER) AS bucket,
    list(file_id ORDER BY file_id) AS file_ids,
    list(cnt ORDER BY file_id) AS counts
FROM postings
GROUP BY word, block_no
