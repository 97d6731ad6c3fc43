-- Fees paid per sender over the whole chain (heights above 0), any transaction type.
SELECT sender_id AS address, count(*)::BIGINT AS txs, sum(fee)::BIGINT AS fees
FROM chain_txs
WHERE block_height > 0
GROUP BY sender_id
