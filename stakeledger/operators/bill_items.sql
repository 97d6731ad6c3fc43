-- Due amounts per producer, period, payee type and address.
-- Reads the tables of ledger_tables.sql.
SELECT producer, y, m, d, q, payee_type, address, amount, rows FROM items
