-- The hours in which a watched word occurs at least three times.
WITH messages AS (
    SELECT DISTINCT message_id, make_timestamp(epoch_us(written_at)) AS written_at, line
    FROM line_feed
    WHERE written_at IS NOT NULL
),
tokens AS (
    SELECT written_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM messages
)
SELECT
    date_trunc('hour', written_at) AS window_start,
    word AS entry,
    count(*) AS cnt,
    list(written_at ORDER BY written_at)[3] AS reached_at
FROM tokens
WHERE word IN (SELECT entry FROM word_lists WHERE list_name = 'watch')
GROUP BY window_start, word
HAVING cnt >= 3
