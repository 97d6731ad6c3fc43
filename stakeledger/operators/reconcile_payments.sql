-- Every submitted payout id as settled, missing from the chain, or orphaned from the ledger.
-- Reads the tables of ledger_tables.sql.
SELECT s.transaction_id, s.producer, s.on_chain,
       CASE WHEN NOT s.on_chain THEN 'missing' WHEN coalesce(m.n, 0) > 0 THEN 'settled' ELSE 'orphaned' END AS status,
       s.amount, coalesce(m.n, 0)::BIGINT AS marked_rows
FROM (
    SELECT transaction_id, min(producer) AS producer, sum(amount)::BIGINT AS amount,
           transaction_id IN (SELECT id FROM chain_txs) AS on_chain
    FROM subs GROUP BY transaction_id
) s
LEFT JOIN (SELECT transaction_id, count(*) AS n FROM marks GROUP BY transaction_id) m USING (transaction_id)
