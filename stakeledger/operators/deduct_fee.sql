-- Batch items after the fee is charged to the first reserve able to cover it.
-- Reads the tables of ledger_tables.sql.
SELECT producer, order_no, chunk, position_in_chunk, address, payee_type, amount, fee_payer FROM deducted
