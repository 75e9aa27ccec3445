-- The ten words of each day that rose most against the seven days before.
WITH dated AS (
    SELECT DISTINCT message_id, CAST(make_timestamp(epoch_us(written_at)) AS DATE) AS day, line
    FROM line_feed
    WHERE written_at IS NOT NULL
),
tokens AS (
    SELECT day, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM dated
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
daily AS (SELECT day, word, count(*) AS cnt FROM words GROUP BY day, word),
scored AS (
    SELECT
        today.day, today.word, today.cnt,
        CAST(coalesce(sum(earlier.cnt), 0) AS BIGINT) AS prior_cnt,
        7 * (today.cnt + 1) / (prior_cnt + 7) AS score
    FROM daily AS today
    LEFT JOIN daily AS earlier
        ON earlier.word = today.word AND earlier.day BETWEEN today.day - 7 AND today.day - 1
    GROUP BY today.day, today.word, today.cnt
)
SELECT
    day, word,
    CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS INTEGER) AS rank,
    cnt, prior_cnt, score
FROM scored
QUALIFY rank <= 10
