-- The totals of the usable rows of the submitted tallies.
SELECT
    word,
    CAST(sum(cnt) AS BIGINT) AS cnt,
    count(DISTINCT shard_id) AS n_shards,
    nullif(CAST(strpos('mnopq', lower(left(word, 1))) - 1 AS INTEGER), -1) AS bucket
FROM shard_tallies
WHERE word <> '' AND cnt >= 1
GROUP BY word
