-- Submitted payout ids that mark ledger rows but have not settled.
-- Reads the tables of ledger_tables.sql.
SELECT m.transaction_id, min(a.producer) AS producer, count(*)::BIGINT AS rows
FROM marks m JOIN adjusted a ON a.height = m.height AND a.address = m.address AND a.payee_type = m.payee_type AND a.payee_ord = m.payee_ord
WHERE m.transaction_id NOT IN (SELECT transaction_id FROM settled_rows)
GROUP BY m.transaction_id
