-- The overlap and the cosine of every two named sources.
WITH tokens AS (
    SELECT source, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines LEFT JOIN text_files USING (file_id)
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
tally AS (SELECT source, word, count(*) AS cnt FROM words GROUP BY source, word),
sources AS (
    SELECT source, count(*) AS n_words, sqrt(sum(cnt * cnt)) AS norm FROM tally GROUP BY source
),
common AS (
    SELECT a.source AS source_a, b.source AS source_b, count(*) AS n, sum(a.cnt * b.cnt) AS product
    FROM tally AS a JOIN tally AS b ON a.word = b.word AND a.source < b.source
    GROUP BY ALL
)
SELECT
    a.source AS source_a,
    b.source AS source_b,
    coalesce(n, 0) AS n_shared,
    a.n_words - n_shared AS n_only_a,
    b.n_words - n_shared AS n_only_b,
    n_shared / (n_shared + n_only_a + n_only_b) AS jaccard,
    coalesce(product, 0) / (a.norm * b.norm) AS cosine
FROM sources AS a
JOIN sources AS b ON a.source < b.source
LEFT JOIN common ON common.source_a = a.source AND common.source_b = b.source
