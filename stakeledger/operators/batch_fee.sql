-- The dynamic fee of every payment batch from its size.
-- Reads the tables of ledger_tables.sql.
SELECT producer, order_no, chunk, recipients, size, fee FROM priced
