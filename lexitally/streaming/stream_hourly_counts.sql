-- Word counts by hour of writing, over the messages at most an hour late.
WITH on_time AS (
    SELECT DISTINCT
        message_id, line,
        date_trunc('hour', make_timestamp(epoch_us(written_at))) AS window_start
    FROM line_feed
    WHERE epoch_us(arrived_at) - epoch_us(written_at) <= 3600000000
),
tokens AS (
    SELECT window_start, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM on_time
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]'))
SELECT
    window_start, word,
    CAST(strpos('mnopq', lower(left(word, 1))) - 1 AS INTEGER) AS bucket,
    count(*) AS cnt
FROM words
GROUP BY window_start, word
