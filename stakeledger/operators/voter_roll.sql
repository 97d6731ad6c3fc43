-- Each tracked block's voters: senders whose latest vote at or below the block names its producer.
WITH v AS (
    SELECT id, sender_id, sender_public_key, block_height, sequence,
           json_extract(asset, '$.votes') AS votes, json_type(asset, '$.votes') AS shape
    FROM chain_txs
    WHERE (type_group = 2 AND type = 2) OR (type_group = 1 AND type = 3)
),
keys AS (SELECT generator_public_key AS pk, min(producer) AS producer FROM chain_blocks GROUP BY generator_public_key),
weighted AS (
    SELECT v.id, v.sender_id, v.sender_public_key, v.block_height, v.sequence, e.key AS name, e.value AS percent
    FROM v, unnest(map_entries(json_transform(v.votes, '"MAP(VARCHAR, DECIMAL(5,2))"'))) AS u(e)
    WHERE v.shape = 'OBJECT'
),
unvotes AS (
    SELECT id, sender_id, sender_public_key, block_height, sequence, NULL AS name, 0::DECIMAL(5,2) AS percent
    FROM v WHERE shape = 'OBJECT' AND json_array_length(json_keys(votes)) = 0
),
legacy AS (
    SELECT v.id, v.sender_id, v.sender_public_key, v.block_height, v.sequence, u.s AS entry,
           bool_or(starts_with(u.s, '+')) OVER (PARTITION BY v.id) AS has_plus
    FROM v, unnest(json_transform(v.votes, '["VARCHAR"]')) AS u(s)
    WHERE v.shape = 'ARRAY'
),
legacy_rows AS (
    SELECT DISTINCT id, sender_id, sender_public_key, block_height, sequence,
           CASE WHEN starts_with(entry, '+') THEN substr(entry, 2) END AS name,
           CASE WHEN starts_with(entry, '+') THEN 100 ELSE 0 END::DECIMAL(5,2) AS percent
    FROM legacy
    WHERE starts_with(entry, '+') OR (starts_with(entry, '-') AND NOT has_plus)
),
casts AS (
    SELECT c.id, c.sender_id, c.sender_public_key, c.block_height, c.sequence,
           coalesce(k.producer, c.name) AS candidate, c.percent
    FROM (SELECT * FROM weighted UNION ALL SELECT * FROM unvotes UNION ALL SELECT * FROM legacy_rows) c
    LEFT JOIN keys k ON k.pk = c.name
),
vote_txs AS (SELECT DISTINCT id, sender_id, block_height, sequence FROM casts),
tracked AS (SELECT height, producer FROM chain_blocks WHERE producer IN (SELECT producer FROM producers)),
latest AS (
    SELECT t.height, t.producer, x.sender_id,
           arg_max(x.id, x.block_height * 1000000 + x.sequence) AS id
    FROM tracked t JOIN vote_txs x ON x.block_height <= t.height
    GROUP BY t.height, t.producer, x.sender_id
)
SELECT l.height, l.producer, l.sender_id AS address, c.sender_public_key AS public_key, c.percent
FROM latest l
JOIN casts c ON c.id = l.id AND c.candidate = l.producer
