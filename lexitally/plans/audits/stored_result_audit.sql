-- The faults in the stored files of each run.
WITH valid AS (
    SELECT
        run_id, file_no, line_no,
        split_part(line, chr(9), 1) AS word,
        TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS cnt
    FROM stored_lines
    WHERE regexp_full_match(line, '[m-qM-Q][^ \t\n\r\f]*\t[1-9][0-9]{0,17}')
),
checked AS (
    SELECT *, lag(word) OVER (PARTITION BY run_id, file_no ORDER BY line_no) AS word_above
    FROM valid
),
faults AS (
    SELECT
        run_id, exit_status,
        (SELECT count(*) FROM stored_lines WHERE run_id = stored_runs.run_id) AS n_lines,
        count(word) AS n_valid,
        count(*) FILTER (file_no <> strpos('mnopq', lower(left(word, 1))) - 1) AS n_misfiled,
        count(*) FILTER (word < word_above) AS n_unsorted,
        count(word) - count(DISTINCT word) AS n_repeated
    FROM stored_runs LEFT JOIN checked USING (run_id)
    GROUP BY run_id, exit_status
)
SELECT
    run_id, n_lines, n_lines - n_valid AS n_malformed, n_misfiled, n_unsorted, n_repeated,
    coalesce(exit_status = 0, false)
        AND n_malformed + n_misfiled + n_unsorted + n_repeated = 0 AS sound
FROM faults
