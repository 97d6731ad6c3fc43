-- Claimed lock amounts received per address, lock and claim both on the chain (heights above 0).
WITH locks AS (SELECT id, block_height, sender_id, recipient_id, amount FROM chain_txs WHERE type_group = 1 AND type = 8),
claims AS (
    SELECT json_extract_string(asset, '$.claim.lockTransactionId') AS lock_id, block_height
    FROM chain_txs WHERE type_group = 1 AND type = 9
),
claimed AS (
    SELECT l.* FROM locks l
    WHERE l.block_height > 0 AND EXISTS (SELECT 1 FROM claims c WHERE c.lock_id = l.id AND c.block_height > 0)
)
SELECT recipient_id AS address, count(*)::BIGINT AS locks, sum(coalesce(amount, 0))::BIGINT AS amount
FROM claimed
GROUP BY recipient_id
