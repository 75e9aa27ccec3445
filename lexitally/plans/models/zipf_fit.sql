-- The least-squares line through log count against log rank, by source.
WITH tokens AS (
    SELECT source, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines LEFT JOIN text_files USING (file_id)
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
tally AS (SELECT source, word, count(*) AS cnt FROM words GROUP BY source, word),
points AS (
    SELECT source, ln(cnt) AS y, ln(row_number() OVER (PARTITION BY source ORDER BY cnt DESC)) AS x
    FROM tally
)
SELECT
    source,
    count(*) AS n_words,
    if(min(y) < max(y), regr_slope(y, x), NULL) AS slope,
    if(min(y) < max(y), regr_intercept(y, x), NULL) AS intercept,
    if(min(y) < max(y), regr_r2(y, x), NULL) AS r2
FROM points
GROUP BY source
