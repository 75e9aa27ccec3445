-- Word counts by day of writing, and the part that arrived on a later day.
WITH dated AS (
    SELECT DISTINCT
        message_id, line,
        CAST(make_timestamp(epoch_us(written_at)) AS DATE) AS day,
        CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS arrival
    FROM line_feed
    WHERE written_at IS NOT NULL
),
tokens AS (
    SELECT day, arrival, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM dated
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]'))
SELECT day, word, count(*) AS cnt, count(*) FILTER (arrival > day) AS late_cnt
FROM words
GROUP BY day, word
