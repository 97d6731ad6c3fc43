-- Net balance change per address over the whole chain: income, donations, transfers, claimed locks and fees.
WITH legs AS (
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
SELECT address, sum(coalesce(delta, 0))::BIGINT AS delta
FROM moves
WHERE address IS NOT NULL AND height > 0
GROUP BY address
