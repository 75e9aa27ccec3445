-- Word counts by source over the distinct messages.
WITH messages AS (SELECT DISTINCT * FROM line_feed),
tokens AS (
    SELECT source, written_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM messages
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]'))
SELECT source, word, count(*) AS cnt, make_timestamp(epoch_us(max(written_at))) AS last_written_at
FROM words
GROUP BY source, word
