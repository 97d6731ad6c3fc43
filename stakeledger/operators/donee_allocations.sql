-- Each donee's allotment of every ledger block.
-- Reads the tables of ledger_tables.sql.
SELECT height, payee_ord, address, share_ratio, allotment FROM donee_rows
