-- Allocation rows due for payment at the newest block's time.
-- Reads the tables of ledger_tables.sql.
SELECT height, address, payee_type, payee_ord, producer, y, m, d, q, allotment FROM due
