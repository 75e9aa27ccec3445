-- Words joined by chains of single edits: the lowest label spreads until none changes.
WITH RECURSIVE tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
counts AS (SELECT word, count(*) AS cnt FROM words GROUP BY word),
long_words AS (SELECT word, md5(word) AS id FROM counts WHERE length(word) >= 7),
stubs AS (
    SELECT id, gap, md5(left(word, gap - 1) || substr(word, gap + 1)) AS stub
    FROM (SELECT *, unnest(range(1, length(word) + 1)) AS gap FROM long_words)
),
shortened AS (SELECT id, stub FROM stubs WHERE stub IN (SELECT id FROM long_words)),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM stubs AS a JOIN stubs AS b USING (stub, gap) WHERE a.id <> b.id
    UNION ALL SELECT id, stub FROM shortened
    UNION ALL SELECT stub, id FROM shortened
),
labels (id, label) USING KEY (id) AS (
    SELECT id, id FROM long_words
    UNION ALL
    SELECT other, min(labels.label)
    FROM labels JOIN links USING (id) JOIN recurring.labels AS held ON held.id = other
    WHERE labels.label < held.label
    GROUP BY other
),
members AS (
    SELECT word, cnt, coalesce(label, md5(word)) AS label
    FROM counts LEFT JOIN labels ON id = md5(word)
)
SELECT
    word, cnt,
    first_value(word) OVER (PARTITION BY label ORDER BY cnt DESC, word) AS head,
    count(*) OVER (PARTITION BY label) AS n_members,
    CAST(sum(cnt) OVER (PARTITION BY label) AS BIGINT) AS family_cnt
FROM members
