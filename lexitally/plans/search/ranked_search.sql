-- The ten best files for each saved search, by BM25.
WITH tokens AS (
    SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
wanted AS (
    SELECT DISTINCT search_id, unnest(regexp_extract_all(terms, '[^ \t\n\r\f]+')) AS word
    FROM saved_searches
),
tally AS (SELECT file_id, word, count(*) AS tf FROM tokens GROUP BY file_id, word),
measured AS (
    SELECT
        *,
        (SELECT count(DISTINCT file_id) FROM text_lines) AS n,
        count(*) OVER (PARTITION BY word) AS df,
        sum(tf) OVER (PARTITION BY file_id) / sum(tf) OVER () AS share
    FROM tally
),
scored AS (
    SELECT
        search_id, file_id,
        sum(
            ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * share * n))
        ) AS score
    FROM measured JOIN wanted USING (word)
    GROUP BY search_id, file_id
)
SELECT
    search_id, file_id,
    CAST(
        row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, file_id) AS INTEGER
    ) AS rank,
    score
FROM scored
QUALIFY rank <= 10
