-- Occurrences of each word in the documents and the corpus together.
WITH texts AS (SELECT text FROM documents UNION ALL SELECT line FROM text_lines),
tokens AS (
    SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
    FROM texts
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]'))
SELECT word, count(*) AS cnt FROM words GROUP BY word
