-- Fresh counts of the corpus before and after the edits.
WITH original AS (SELECT DISTINCT * FROM text_lines),
winners AS (
    SELECT *
    FROM line_edits
    WHERE kind IN ('put', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY file_id, byte_offset ORDER BY edited_at DESC, edit_id DESC
    ) = 1
),
versions AS (
    SELECT false AS edited, line FROM original
    UNION ALL SELECT true, line FROM original ANTI JOIN winners USING (file_id, byte_offset)
    UNION ALL SELECT true, line FROM winners WHERE kind = 'put'
),
tokens AS (
    SELECT edited, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM versions
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]'))
SELECT word, count(*) FILTER (NOT edited) AS cnt_before, count(*) FILTER (edited) AS cnt_after
FROM words
GROUP BY word
