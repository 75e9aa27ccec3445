-- The tokens of the documents that start with m to q.
WITH tokens AS (
    SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
    FROM documents
)
SELECT doc_id, word FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')
