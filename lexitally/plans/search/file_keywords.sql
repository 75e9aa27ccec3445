-- The five words of each file with the highest TF-IDF.
WITH tokens AS (
    SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
tally AS (SELECT file_id, word, count(*) AS cnt FROM words GROUP BY file_id, word),
spread AS (SELECT word, count(*) AS n_files FROM tally GROUP BY word),
scored AS (
    SELECT *, cnt * ln((SELECT count(DISTINCT file_id) FROM text_lines) / n_files) AS score
    FROM tally JOIN spread USING (word)
)
SELECT
    file_id, word,
    CAST(
        row_number() OVER (PARTITION BY file_id ORDER BY round(score, 6) DESC, word) AS INTEGER
    ) AS rank,
    cnt, n_files, score
FROM scored
QUALIFY rank <= 5
