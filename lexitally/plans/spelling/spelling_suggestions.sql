-- Lower-case words missing from the lexicon, with the entries one edit away.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word),
lexicon AS (SELECT DISTINCT entry FROM word_lists WHERE list_name = 'lexicon'),
missing AS (
    SELECT * FROM counts ANTI JOIN lexicon ON word = entry
    WHERE regexp_full_match(word, '[m-q][a-z]*')
),
word_stubs AS (
    SELECT word, gap, left(word, gap - 1) || substr(word, gap + 1) AS stub
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS gap FROM missing)
),
entry_stubs AS (
    SELECT entry, gap, left(entry, gap - 1) || substr(entry, gap + 1) AS stub
    FROM (SELECT entry, unnest(range(1, length(entry) + 1)) AS gap FROM lexicon)
),
candidates AS (
    SELECT word, entry FROM word_stubs JOIN entry_stubs USING (stub, gap)
    UNION SELECT word, entry FROM word_stubs JOIN lexicon ON stub = entry
    UNION SELECT word, entry FROM missing JOIN entry_stubs ON stub = word
),
uses AS (SELECT word AS entry, cnt AS entry_cnt FROM counts)
SELECT
    word, cnt,
    CAST(count(entry) AS INTEGER) AS n_candidates,
    first(entry ORDER BY entry_cnt DESC NULLS LAST, entry) AS suggestion
FROM missing LEFT JOIN candidates USING (word) LEFT JOIN uses USING (entry)
GROUP BY word, cnt
