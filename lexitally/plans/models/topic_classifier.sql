-- The naive Bayes topic of each unlabelled file, scoring every word for every topic.
WITH tokens AS (
    SELECT file_id, topic, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
    FROM text_lines JOIN text_files USING (file_id)
),
words AS (SELECT * FROM tokens WHERE regexp_matches(word, '^[m-qM-Q]')),
training AS (SELECT topic, word, count(*) AS cnt FROM words WHERE topic IS NOT NULL GROUP BY ALL),
topics AS (
    SELECT
        topic,
        count(*) / (SELECT count(topic) FROM text_files) AS prior,
        (SELECT count(*) FROM words WHERE words.topic = text_files.topic)
            + 0.1 * (SELECT count(DISTINCT word) FROM training) AS mass
    FROM text_files
    WHERE topic IS NOT NULL
    GROUP BY topic
),
candidates AS (
    SELECT file_id, unnest((SELECT list(topic) FROM topics)) AS topic
    FROM text_files
    WHERE text_files.topic IS NULL
),
known AS (SELECT file_id, word FROM words SEMI JOIN training USING (word)),
scored AS (
    SELECT
        file_id, topic,
        ln(prior) + sum(if(word IS NULL, 0, ln((coalesce(cnt, 0) + 0.1) / mass))) AS score
    FROM candidates
    JOIN topics USING (topic)
    LEFT JOIN known USING (file_id)
    LEFT JOIN training USING (topic, word)
    GROUP BY file_id, topic, prior
)
SELECT file_id, topic, score
FROM scored
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY round(score, 6) DESC, topic) = 1
