-- Occurrences of each word in the documents.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
    FROM documents
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]'))
SELECT word, count(*) AS cnt FROM words GROUP BY word
