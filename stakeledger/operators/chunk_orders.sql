-- Pay-order items cut into batches of at most 256 recipients.
-- Reads the tables of ledger_tables.sql.
SELECT producer, order_no, chunk, position_in_chunk, payee_type, address, amount FROM chunks
