-- The canonical chain the node events describe: live blocks and their live transactions.
WITH e AS (SELECT DISTINCT * FROM node_events),
blocks AS (
    SELECT block_id, arg_max(kind, seq) AS kind, arg_max(height, seq) AS height, arg_max(producer, seq) AS producer
    FROM e WHERE kind IN ('block.applied', 'block.reverted')
    GROUP BY block_id
),
txs AS (
    SELECT transaction_id, arg_max(kind, seq) AS kind, arg_max(block_id, seq) AS block_id
    FROM e WHERE kind IN ('transaction.applied', 'transaction.reverted') AND transaction_id IS NOT NULL
    GROUP BY transaction_id
)
SELECT b.height, b.block_id, b.producer,
       (SELECT count(*) FROM txs t WHERE t.block_id = b.block_id AND t.kind = 'transaction.applied')::BIGINT AS txs
FROM blocks b
WHERE b.kind = 'block.applied'
