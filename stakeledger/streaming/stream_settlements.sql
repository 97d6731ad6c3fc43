-- Settlement state of each submitted payout id from its latest transaction event.
WITH ids AS (SELECT DISTINCT transaction_id FROM payout_submissions),
last AS (
    SELECT transaction_id, arg_max(kind, seq) AS kind, arg_max(height, seq) AS height
    FROM node_events
    WHERE kind IN ('transaction.applied', 'transaction.reverted')
    GROUP BY transaction_id
)
SELECT i.transaction_id,
       CASE l.kind WHEN 'transaction.applied' THEN 'settled' WHEN 'transaction.reverted' THEN 'cleared' ELSE 'pending' END AS state,
       CASE WHEN l.kind = 'transaction.applied' THEN (1650000000 + b.timestamp)::BIGINT END AS settled
FROM ids i
LEFT JOIN last l USING (transaction_id)
LEFT JOIN chain_blocks b ON b.height = l.height
