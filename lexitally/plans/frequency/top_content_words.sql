-- The 25 commonest words of each source that are not stop words.
WITH tokens AS (
    SELECT source, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines LEFT JOIN text_files USING (file_id)
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
tally AS (SELECT source, word, count(*) AS cnt FROM words GROUP BY source, word),
stop_words AS (SELECT entry FROM word_lists WHERE list_name = 'stop')
SELECT
    source, word,
    CAST(row_number() OVER (PARTITION BY source ORDER BY cnt DESC, word) AS INTEGER) AS rank,
    cnt
FROM tally ANTI JOIN stop_words ON lower(word) = lower(entry)
QUALIFY rank <= 25
