-- How each successful run differs from the one before it for the same corpus.
WITH valid AS (
    SELECT
        run_id, file_no, line_no,
        split_part(line, chr(9), 1) AS word,
        TRY_CAST(split_part(line, chr(9), 2) AS BIGINT) AS cnt
    FROM stored_lines
    WHERE regexp_full_match(line, '[m-qM-Q][^ \t\n\r\f]*\t[1-9][0-9]{0,17}')
),
results AS (SELECT run_id, word, sum(cnt) AS cnt FROM valid GROUP BY run_id, word),
pairs AS (
    SELECT
        run_id,
        lag(run_id) OVER (PARTITION BY corpus ORDER BY started_at, run_id) AS previous_run_id
    FROM stored_runs
    WHERE exit_status = 0
    QUALIFY previous_run_id IS NOT NULL
),
earlier AS (
    SELECT pairs.run_id, word, cnt AS previous_cnt
    FROM pairs JOIN results ON results.run_id = previous_run_id
),
compared AS (SELECT * FROM results FULL JOIN earlier USING (run_id, word))
SELECT
    run_id, previous_run_id,
    count(word) FILTER (previous_cnt IS NULL) AS n_added,
    count(word) FILTER (cnt IS NULL) AS n_removed,
    count(*) FILTER (cnt <> previous_cnt) AS n_changed,
    count(*) FILTER (cnt = previous_cnt) AS n_same,
    CAST(coalesce(sum(cnt), 0) - coalesce(sum(previous_cnt), 0) AS BIGINT) AS net_change,
    n_added + n_removed + n_changed = 0 AS identical
FROM pairs LEFT JOIN compared USING (run_id)
GROUP BY run_id, previous_run_id
