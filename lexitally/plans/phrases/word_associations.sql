-- Pairs of words within five tokens of each other, and their lift.
WITH lines AS (
    SELECT row_number() OVER () AS row_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tokens
    FROM text_lines
),
placed AS MATERIALIZED (
    SELECT row_id, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS word FROM lines
),
words AS (SELECT * FROM placed WHERE regexp_matches(word, '^[m-qM-Q]')),
reaches AS (SELECT row_id, word AS other, pos + unnest([1, 2, 3, 4, 5]) AS pos FROM words),
pairs AS (
    SELECT least(word, other) AS word_a, greatest(word, other) AS word_b, count(*) AS cnt
    FROM words JOIN reaches USING (row_id, pos)
    WHERE word <> other
    GROUP BY ALL
),
totals AS (
    SELECT word, sum(cnt) AS total
    FROM (SELECT unnest([word_a, word_b]) AS word, cnt FROM pairs)
    GROUP BY word
)
SELECT word_a, word_b, cnt, 2 * (SELECT sum(cnt) FROM pairs) * cnt / (a.total * b.total) AS lift
FROM pairs JOIN totals AS a ON a.word = word_a JOIN totals AS b ON b.word = word_b
WHERE cnt >= 3
