-- Ledger rows in coins with vote amount and settlement time.
-- Reads the tables of ledger_tables.sql.
SELECT height, address, payee_type, payee_ord, balance, vote_percent, vote, valid_vote, share_ratio, allotment, transaction_id, settled_time FROM alloc_v
