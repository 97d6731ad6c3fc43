-- Per voter, blocks in the chain's time range and how often the valid vote did not drop at the next block.
-- Reads the tables of ledger_tables.sql.
SELECT producer, address, blocks, not_reduced, vote_changes FROM commitment
