-- Per producer, the latest settled payment.
-- Reads the tables of ledger_tables.sql.
SELECT producer, round, height, transaction_id, settled FROM last_paid
