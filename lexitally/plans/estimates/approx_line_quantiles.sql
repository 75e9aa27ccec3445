-- Percentiles of the number of tokens in a line, by source.
WITH lengths AS (
    SELECT source, CAST(coalesce(len(regexp_extract_all(line, '[^ \t\n\r\f]+')), 0) AS INTEGER) AS n
    FROM text_lines LEFT JOIN text_files USING (file_id)
)
SELECT
    source,
    count(*) AS n_lines,
    max(n) AS max_tokens,
    list(n ORDER BY n)[(n_lines * 50 + 99) // 100] AS p50,
    list(n ORDER BY n)[(n_lines * 90 + 99) // 100] AS p90,
    list(n ORDER BY n)[(n_lines * 99 + 99) // 100] AS p99
FROM lengths
GROUP BY source
