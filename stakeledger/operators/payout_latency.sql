-- Seconds from each payout's submission to its block, per producer and pay period.
WITH payouts AS (
    SELECT DISTINCT producer, period, transaction_id,
           min(floor(epoch(submitted_at))::BIGINT) OVER (PARTITION BY producer, period, transaction_id) AS submitted
    FROM payout_items
), timed AS (
    SELECT p.*, (SELECT 1650000000 + b.timestamp FROM chain_txs t JOIN chain_blocks b ON b.height = t.block_height
                 WHERE t.id = p.transaction_id) AS settled_at
    FROM payouts p
)
SELECT producer, period, count(*) AS payouts, count(settled_at) AS settled, avg(settled_at - submitted) AS avg_seconds,
       max(settled_at - submitted) AS max_seconds,
       count(*) FILTER (WHERE settled_at IS NULL
                          AND submitted < (SELECT 1650000000 + arg_max(timestamp, height) FROM chain_blocks) - 86400) AS overdue
FROM timed GROUP BY producer, period
