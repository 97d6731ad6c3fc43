-- The payout transaction that paid each allocation row: earliest matching submission.
-- Reads the tables of ledger_tables.sql.
SELECT height, address, payee_type, payee_ord, transaction_id, submitted_at FROM marks
