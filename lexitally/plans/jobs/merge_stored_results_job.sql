-- The total of the newest successful result of each corpus.
WITH valid AS (
    SELECT
        run_id, file_no, line_no,
        split_part(line, chr(9), 1) AS word,
        TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS cnt
    FROM stored_lines
    WHERE regexp_full_match(line, '[m-qM-Q][^ \t\n\r\f]*\t[1-9][0-9]{0,17}')
),
chosen AS (
    SELECT run_id, corpus
    FROM stored_runs
    WHERE exit_status = 0
    QUALIFY row_number() OVER (PARTITION BY corpus ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT
    word,
    CAST(strpos('mnopq', lower(left(word, 1))) - 1 AS INTEGER) AS bucket,
    CAST(sum(cnt) AS BIGINT) AS cnt,
    count(DISTINCT corpus) AS n_corpora
FROM valid JOIN chosen USING (run_id)
GROUP BY word
