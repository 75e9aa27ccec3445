-- Counts of tokens without their case and outer punctuation.
WITH tokens AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word),
spellings AS (
    SELECT
        *,
        regexp_replace(word, '^[^\pL\pM\pN]+|[^\pL\pM\pN]+$', '', 'g') AS core,
        -- lower() maps one character to one, so the dotted I and the final sigma are done first.
        lower(regexp_replace(replace(core, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
            AS term
    FROM counts
)
SELECT
    term,
    CAST(sum(cnt) AS BIGINT) AS cnt,
    count(*) AS n_spellings,
    first(word ORDER BY cnt DESC, word) AS top_spelling
FROM spellings
WHERE regexp_matches(term, '^[m-q]')
GROUP BY term
