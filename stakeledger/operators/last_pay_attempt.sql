-- Per producer, the highest ledger row carrying a payout id.
-- Reads the tables of ledger_tables.sql.
SELECT producer, arg_max(height, (height, payee_type, payee_ord, address)) AS height,
       arg_max(address, (height, payee_type, payee_ord, address)) AS address,
       arg_max(payee_type, (height, payee_type, payee_ord, address)) AS payee_type,
       arg_max(transaction_id, (height, payee_type, payee_ord, address)) AS transaction_id
FROM ledger_rows WHERE transaction_id IS NOT NULL GROUP BY producer
