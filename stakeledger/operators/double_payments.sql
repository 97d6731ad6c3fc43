-- Bill items paid by several transactions on the chain, and what was paid beyond the first.
WITH rows AS (
    SELECT DISTINCT i.*, t.block_height, t.sequence
    FROM payout_items i JOIN chain_txs t ON t.id = i.transaction_id
    WHERE i.period IS NOT NULL
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY producer, period, payee_type, address ORDER BY block_height, sequence, transaction_id) AS place
    FROM rows
)
SELECT producer, period, payee_type, address, max(place) AS payments, sum(amount)::BIGINT AS amount,
       min(transaction_id) FILTER (WHERE place = 1) AS first_transaction_id,
       sum(amount) FILTER (WHERE place > 1)::BIGINT AS excess
FROM ranked GROUP BY producer, period, payee_type, address HAVING max(place) > 1
