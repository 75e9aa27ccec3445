-- How unevenly each word is spread. A file without the word adds its whole weight.
WITH tokens AS (
    SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
tally AS (SELECT file_id, word, count(*) AS cnt FROM words GROUP BY file_id, word),
shares AS (
    SELECT
        word, cnt,
        sum(cnt) OVER (PARTITION BY file_id) / sum(cnt) OVER () AS weight,
        cnt / sum(cnt) OVER (PARTITION BY word) AS share
    FROM tally
)
SELECT
    word,
    CAST(sum(cnt) AS BIGINT) AS cnt,
    count(*) AS n_files,
    max(cnt) AS top_file_cnt,
    (sum(abs(weight - share)) + 1 - sum(weight)) / 2 AS unevenness
FROM shares
GROUP BY word
