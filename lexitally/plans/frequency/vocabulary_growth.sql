-- The words, and the new words, of each day of loading.
WITH dated AS (
    SELECT CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS day, line
    FROM text_lines JOIN text_files USING (file_id)
),
tokens AS (
    SELECT day, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM dated
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
first_seen AS (SELECT word, min(day) AS first_day FROM words GROUP BY word),
days AS (SELECT DISTINCT CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS day FROM text_files),
daily AS (
    SELECT
        day,
        count(word) AS cnt,
        count(DISTINCT word) AS n_words,
        count(DISTINCT word) FILTER (day = first_day) AS new_words
    FROM days LEFT JOIN words USING (day) LEFT JOIN first_seen USING (word)
    GROUP BY day
)
SELECT
    *,
    CAST(sum(cnt) OVER (ORDER BY day) AS BIGINT) AS running_cnt,
    CAST(sum(new_words) OVER (ORDER BY day) AS BIGINT) AS running_words
FROM daily
