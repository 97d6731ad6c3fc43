-- One merged pay order per merging producer, summed by address.
-- Reads the tables of ledger_tables.sql.
SELECT producer, address, payee_type, amount FROM merged_orders
