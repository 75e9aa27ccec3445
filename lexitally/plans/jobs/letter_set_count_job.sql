-- The counts and buckets for each usable letter set.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word),
usable AS (
    SELECT set_name, letters, regexp_extract_all(letters, '.') AS chars
    FROM letter_sets
    WHERE regexp_full_match(letters, '[^ \t\n\r\f]+')
        AND lower(letters) = letters
        AND len(list_distinct(chars)) = len(chars)
),
buckets AS (
    SELECT set_name, unnest(chars) AS initial, generate_subscripts(chars, 1) - 1 AS bucket
    FROM usable
)
SELECT set_name, word, CAST(bucket AS INTEGER) AS bucket, cnt
FROM counts JOIN buckets ON initial = lower(left(word, 1))
