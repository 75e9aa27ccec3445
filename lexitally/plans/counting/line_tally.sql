-- Word frequencies within each line of the documents.
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) - 1 AS line_no, unnest(parts) AS line
    FROM (SELECT doc_id, regexp_split_to_array(text, '\r\n|\r|\n') AS parts FROM documents)
),
tokens AS (
    SELECT doc_id, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM lines
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]'))
SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, word, count(*) AS cnt
FROM words
GROUP BY doc_id, line_no, word
