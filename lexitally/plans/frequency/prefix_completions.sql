-- The five commonest words for each prefix of up to four characters.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
counts AS (SELECT word, count(*) AS cnt FROM words GROUP BY word),
prefixed AS (SELECT DISTINCT left(word, unnest([1, 2, 3, 4])) AS prefix, word, cnt FROM counts)
SELECT
    prefix,
    count(*) AS n_words,
    CAST(sum(cnt) AS BIGINT) AS cnt,
    list(word ORDER BY cnt DESC, word)[1:5] AS completions
FROM prefixed
GROUP BY prefix
