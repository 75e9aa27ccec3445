-- Where each saved search occurs as consecutive tokens of a file.
WITH lines AS (
    SELECT file_id, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tokens
    FROM (SELECT DISTINCT * FROM text_lines)
),
placed AS (
    SELECT file_id, byte_offset, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token
    FROM lines
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset, pos) AS place
    FROM placed
),
phrases AS (
    SELECT search_id, len(parts) AS n, generate_subscripts(parts, 1) AS nth, unnest(parts) AS token
    FROM (SELECT search_id, regexp_extract_all(terms, '[^ \t\n\r\f]+') AS parts FROM saved_searches)
),
matches AS (
    SELECT search_id, file_id, min(byte_offset) AS byte_offset
    FROM numbered JOIN phrases USING (token)
    GROUP BY search_id, file_id, place - nth, n
    HAVING count(*) = n
)
SELECT search_id, file_id, count(*) AS n_matches, min(byte_offset) AS first_offset
FROM matches
GROUP BY search_id, file_id
