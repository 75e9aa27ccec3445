-- Files and words beneath every folder.
WITH tokens AS (
    SELECT file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
prefixes AS (
    SELECT file_id, left(path, unnest(range(1, length(path) + 1))) AS folder FROM text_files
),
folders AS (SELECT * FROM prefixes WHERE ends_with(folder, '/')),
sizes AS (SELECT folder, count(*) AS n_files FROM folders GROUP BY folder),
tally AS (
    SELECT folder, word, count(*) AS cnt FROM words JOIN folders USING (file_id) GROUP BY ALL
)
SELECT
    folder, n_files,
    CAST(coalesce(sum(cnt), 0) AS BIGINT) AS cnt,
    count(word) AS n_words,
    first(word ORDER BY cnt DESC, word) AS top_word
FROM sizes LEFT JOIN tally USING (folder)
GROUP BY folder, n_files
