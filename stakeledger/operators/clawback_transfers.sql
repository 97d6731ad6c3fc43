-- Lowered balance of voters who moved funds right after a block.
-- Reads the tables of ledger_tables.sql.
SELECT height, address, org_balance, spent, balance FROM clawed_transfers
