-- The first message to arrive with each word that the corpus lacks.
WITH known AS (
    SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines
),
tokens AS (
    SELECT *, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM line_feed
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]'))
SELECT word, message_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at, source
FROM words ANTI JOIN known USING (word)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY arrived_at, message_id) = 1
