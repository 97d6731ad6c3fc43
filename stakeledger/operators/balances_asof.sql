-- Each voter-roll entry's balance replayed from history up to and including its height, and its vote weight.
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
),
roll AS (
SELECT l.height, l.producer, l.sender_id AS address, c.sender_public_key AS public_key, c.percent
FROM latest l
JOIN casts c ON c.id = l.id AND c.candidate = l.producer
),
legs AS (
    SELECT t.id, t.block_height, t.sender_id,
           json_extract_string(t.asset, '$.transfers[' || i || '].recipientId') AS recipient,
           TRY_CAST(json_extract_string(t.asset, '$.transfers[' || i || '].amount') AS BIGINT) AS amount,
           'transfer' AS kind
    FROM chain_txs t,
         range(coalesce(CASE WHEN json_type(t.asset, '$.transfers') = 'ARRAY'
                             THEN json_array_length(t.asset, '$.transfers')::BIGINT END, 0)) AS r(i)
    WHERE t.type_group = 1 AND t.type = 6
    UNION ALL
    SELECT id, block_height, sender_id, recipient_id, amount, CASE WHEN type = 0 THEN 'legacy' ELSE 'lock' END
    FROM chain_txs WHERE type_group = 1 AND type IN (0, 8)
),
locks AS (SELECT id, block_height, sender_id, recipient_id, amount FROM chain_txs WHERE type_group = 1 AND type = 8),
claims AS (
    SELECT json_extract_string(asset, '$.claim.lockTransactionId') AS lock_id, block_height
    FROM chain_txs WHERE type_group = 1 AND type = 9
),
claimed AS (
    SELECT l.* FROM locks l
    WHERE l.block_height > 0 AND EXISTS (SELECT 1 FROM claims c WHERE c.lock_id = l.id AND c.block_height > 0)
),
moves AS (
    SELECT p.address, c.height,
           c.reward - coalesce((SELECT sum(v) FROM unnest(map_values(c.donations)) AS u(v)), 0) + c.total_fee - coalesce(c.burned_fee, 0) AS delta
    FROM chain_blocks c JOIN producers p ON p.public_key = c.generator_public_key
    UNION ALL
    SELECT e.key, c.height, e.value FROM chain_blocks c, unnest(map_entries(c.donations)) AS u(e) WHERE c.donations IS NOT NULL
    UNION ALL
    SELECT recipient, block_height, amount FROM legs WHERE kind IN ('transfer', 'legacy') AND amount IS NOT NULL
    UNION ALL
    SELECT sender_id, block_height, -amount FROM legs WHERE kind IN ('transfer', 'legacy') AND amount IS NOT NULL
    UNION ALL
    SELECT recipient_id, (SELECT min(c.block_height) FROM claims c WHERE c.lock_id = l.id AND c.block_height > 0), amount FROM claimed l
    UNION ALL
    SELECT sender_id, (SELECT min(c.block_height) FROM claims c WHERE c.lock_id = l.id AND c.block_height > 0), -amount FROM claimed l
    UNION ALL
    SELECT sender_id, block_height, -fee FROM chain_txs
)
SELECT height, address, balance, percent,
       ((balance::HUGEINT * round(percent * 100)::HUGEINT) // 10000)::BIGINT AS vote
FROM (
SELECT r.height, r.address,
       coalesce((SELECT sum(m.delta) FROM moves m WHERE m.address = r.address AND m.height > 0 AND m.height <= r.height), 0)::BIGINT AS balance,
       r.percent
FROM roll r
)
