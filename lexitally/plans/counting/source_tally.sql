-- Word frequencies within each source of the documents.
WITH tokens AS (
    SELECT source, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
    FROM documents
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]'))
SELECT source, word, count(*) AS cnt FROM words GROUP BY source, word
