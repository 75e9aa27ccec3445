-- A fresh count of all listed files, with the first and last load of each word.
WITH dated AS (
    SELECT CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS day, line
    FROM text_lines JOIN text_files USING (file_id)
),
tokens AS (
    SELECT day, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM dated
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]'))
SELECT
    word,
    CAST(strpos('mnopq', lower(left(word, 1))) - 1 AS INTEGER) AS bucket,
    count(*) AS cnt,
    min(day) AS first_day,
    max(day) AS last_day
FROM words
GROUP BY word
