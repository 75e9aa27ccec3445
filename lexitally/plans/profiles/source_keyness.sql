-- The twenty words that each source overuses most, by log-likelihood.
WITH tokens AS (
    SELECT source, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines LEFT JOIN text_files USING (file_id)
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
tally AS (SELECT source, word, count(*) AS cnt FROM words GROUP BY source, word),
totals AS (
    SELECT
        *,
        sum(cnt) OVER (PARTITION BY word) AS word_cnt,
        sum(cnt) OVER (PARTITION BY source) AS source_cnt,
        sum(cnt) OVER () AS total
    FROM tally
),
scored AS (
    SELECT
        source, word, cnt,
        CAST(word_cnt - cnt AS BIGINT) AS other_cnt,
        source_cnt / total AS p,
        2 * cnt * ln(cnt / (word_cnt * p))
            + if(other_cnt = 0, 0, 2 * other_cnt * ln(other_cnt / (word_cnt * (1 - p)))) AS score
    FROM totals
    WHERE cnt * total > word_cnt * source_cnt
)
SELECT
    source, word,
    CAST(
        row_number() OVER (PARTITION BY source ORDER BY round(score, 6) DESC, word) AS INTEGER
    ) AS rank,
    cnt, other_cnt, score
FROM scored
QUALIFY rank <= 20
