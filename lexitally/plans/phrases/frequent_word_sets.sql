-- Sets of two to four words that share enough lines, each size grown from the last.
WITH lines AS (SELECT row_number() OVER () AS row_id, line FROM text_lines),
tokens AS (
    SELECT row_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM lines
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
needed AS (SELECT greatest(5, count(*) / 5000) AS support FROM text_lines),
singles AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT row_id, word FROM words)
    QUALIFY count(*) OVER (PARTITION BY word) >= (SELECT support FROM needed)
),
pairs AS MATERIALIZED (
    SELECT row_id, a.word AS prefix, b.word
    FROM singles AS a JOIN singles AS b USING (row_id)
    WHERE a.word < b.word
    QUALIFY count(*) OVER (PARTITION BY a.word, b.word) >= (SELECT support FROM needed)
),
triples AS MATERIALIZED (
    SELECT row_id, prefix || ' ' || a.word AS prefix, b.word
    FROM pairs AS a JOIN pairs AS b USING (row_id, prefix)
    WHERE a.word < b.word
    QUALIFY count(*) OVER (PARTITION BY a.prefix, a.word, b.word) >= (SELECT support FROM needed)
),
quadruples AS (
    SELECT row_id, prefix || ' ' || a.word AS prefix, b.word
    FROM triples AS a JOIN triples AS b USING (row_id, prefix)
    WHERE a.word < b.word
),
held AS (
    SELECT *, 2 AS n_words FROM pairs
    UNION ALL SELECT *, 3 FROM triples
    UNION ALL SELECT *, 4 FROM quadruples
)
SELECT prefix || ' ' || word AS words, n_words, count(*) AS support
FROM held
GROUP BY prefix, word, n_words
HAVING count(*) >= (SELECT support FROM needed)
