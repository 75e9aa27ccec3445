-- Every token of every distinct line, with its position and bucket.
WITH lines AS (
    SELECT file_id, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tokens
    FROM (SELECT DISTINCT * FROM text_lines)
),
placed AS (
    SELECT file_id, byte_offset, generate_subscripts(tokens, 1) - 1 AS pos, unnest(tokens) AS token
    FROM lines
)
SELECT
    file_id, byte_offset, CAST(pos AS INTEGER) AS pos, token,
    nullif(CAST(strpos('mnopq', lower(left(token, 1))) - 1 AS INTEGER), -1) AS bucket
FROM placed
