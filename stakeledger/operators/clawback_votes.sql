-- Lowered vote percent of voters who cut their vote right after a block.
-- Reads the tables of ledger_tables.sql.
SELECT height, address, org_vote_percent, vote_percent FROM clawed_votes
