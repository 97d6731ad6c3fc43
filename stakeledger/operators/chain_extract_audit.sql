-- Per height, the chain tables against the live blocks and transactions of the node's events.
WITH live AS (
    SELECT block_id, arg_max(height, seq) AS height FROM node_events WHERE kind LIKE 'block.%'
    GROUP BY block_id HAVING arg_max(kind, seq) = 'block.applied'
),
fed AS (
    SELECT DISTINCT l.height, t.id
    FROM (SELECT transaction_id AS id, arg_max(block_id, seq) AS block_id FROM node_events
          WHERE kind LIKE 'transaction.%' AND transaction_id IS NOT NULL
          GROUP BY transaction_id HAVING arg_max(kind, seq) = 'transaction.applied') t
    JOIN live l USING (block_id)
),
heights AS (SELECT height FROM chain_blocks UNION SELECT block_height FROM chain_txs UNION SELECT height FROM live),
numbers AS (
    SELECT h.height, b.block_id,
           (SELECT count(*) FROM fed f WHERE f.height = h.height AND (f.height, f.id) NOT IN (SELECT (block_height, id) FROM chain_txs)) AS missing_txs,
           (SELECT count(*) FROM chain_txs t WHERE t.block_height = h.height AND (t.block_height, t.id) NOT IN (SELECT (height, id) FROM fed)) AS surplus_txs,
           b.number_of_transactions - (SELECT count(*) FROM chain_txs t WHERE t.block_height = h.height) AS count_gap,
           (b.total_fee - coalesce((SELECT sum(fee) FROM chain_txs t WHERE t.block_height = h.height), 0))::BIGINT AS fee_gap
    FROM heights h LEFT JOIN chain_blocks b ON b.height = h.height
)
SELECT *, CASE WHEN block_id IS NULL THEN 'missing' WHEN block_id NOT IN (SELECT block_id FROM live) THEN 'replaced'
               WHEN missing_txs <> 0 OR surplus_txs <> 0 OR count_gap <> 0 OR fee_gap <> 0 THEN 'incomplete' ELSE 'ok' END AS status
FROM numbers
