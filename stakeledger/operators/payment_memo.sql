-- The memo of every payment batch and its length in UTF-16 units.
-- Reads the tables of ledger_tables.sql.
SELECT producer, order_no, chunk, memo, memo_units FROM memo_units
