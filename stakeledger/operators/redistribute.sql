-- Voter allocations of clawed-back blocks recomputed with the lowered values.
-- Reads the tables of ledger_tables.sql.
SELECT height, address, balance, org_balance, vote_percent, org_vote_percent, valid_vote, allotment FROM revised
