-- The size and variety of each file.
WITH tokens AS (
    SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
tally AS (SELECT file_id, word, count(*) AS cnt FROM words GROUP BY file_id, word),
sizes AS (SELECT file_id, count(*) AS n_lines FROM text_lines GROUP BY file_id),
lengths AS (SELECT file_id, count(*) AS n_tokens FROM tokens GROUP BY file_id),
shares AS (SELECT *, cnt / sum(cnt) OVER (PARTITION BY file_id) AS p FROM tally)
SELECT
    file_id, n_lines,
    coalesce(n_tokens, 0) AS n_tokens,
    CAST(coalesce(sum(cnt), 0) AS BIGINT) AS cnt,
    count(word) AS n_words,
    count(*) FILTER (cnt = 1) AS n_once,
    sum(p * log2(1 / p)) AS entropy
FROM sizes LEFT JOIN lengths USING (file_id) LEFT JOIN shares USING (file_id)
GROUP BY file_id, n_lines, n_tokens
