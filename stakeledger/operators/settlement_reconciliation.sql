-- Ledger rows with their payout id and settlement time after submissions, confirmations and reverts.
-- Reads the tables of ledger_tables.sql.
SELECT * FROM ledger_rows
