-- Marked allocation rows whose payout is on chain, stamped with the confirming block's time.
-- Reads the tables of ledger_tables.sql.
SELECT height, address, payee_type, payee_ord, transaction_id, settled FROM settled_rows
