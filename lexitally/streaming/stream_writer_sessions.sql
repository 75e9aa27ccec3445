-- Each writer's messages, split wherever more than 30 minutes pass.
WITH messages AS (
    SELECT DISTINCT message_id, writer_id, make_timestamp(epoch_us(written_at)) AS written_at, line
    FROM line_feed
    WHERE writer_id IS NOT NULL AND written_at IS NOT NULL
),
pauses AS (
    SELECT
        *,
        written_at - lag(written_at) OVER (PARTITION BY writer_id ORDER BY written_at) AS pause
    FROM messages
),
spells AS (
    SELECT
        *,
        count(*) FILTER (pause > INTERVAL 30 MINUTES)
            OVER (PARTITION BY writer_id ORDER BY written_at) AS spell
    FROM pauses
),
tokens AS (
    SELECT message_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM messages
)
SELECT
    writer_id,
    min(written_at) AS first_at,
    max(written_at) AS last_at,
    count(DISTINCT message_id) AS n_lines,
    count(word) AS n_tokens,
    count(word) FILTER (regexp_matches(word, '^[m-qM-Q]')) AS cnt,
    count(DISTINCT word) FILTER (regexp_matches(word, '^[m-qM-Q]')) AS n_words
FROM spells LEFT JOIN tokens USING (message_id)
GROUP BY writer_id, spell
