-- Occurrences of each word in three tables, side by side.
WITH texts AS (
    SELECT 'lines' AS origin, line AS text FROM text_lines
    UNION ALL SELECT 'documents', text FROM documents
    UNION ALL SELECT 'conversations', text FROM conversations
),
tokens AS (
    SELECT origin, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
    FROM texts
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]'))
SELECT
    word,
    CAST(strpos('mnopq', lower(left(word, 1))) - 1 AS INTEGER) AS bucket,
    count(*) FILTER (origin = 'lines') AS lines_cnt,
    count(*) FILTER (origin = 'documents') AS documents_cnt,
    count(*) FILTER (origin = 'conversations') AS conversations_cnt,
    count(*) AS cnt
FROM words
GROUP BY word
