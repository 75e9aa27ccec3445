-- Each occurrence of a watched word with five tokens on either side.
WITH lines AS (
    SELECT file_id, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tokens
    FROM (SELECT DISTINCT * FROM text_lines)
),
placed AS (SELECT *, generate_subscripts(tokens, 1) AS nth, unnest(tokens) AS token FROM lines)
SELECT
    file_id, byte_offset, CAST(nth - 1 AS INTEGER) AS pos, token,
    coalesce(array_to_string(tokens[greatest(nth - 5, 1):nth - 1], ' '), '') AS left_context,
    coalesce(array_to_string(tokens[nth + 1:nth + 5], ' '), '') AS right_context
FROM placed
WHERE token IN (SELECT entry FROM word_lists WHERE list_name = 'watch')
