-- Each voter's pro-rata share of every ledger block's voter pool, truncated twice.
-- Reads the tables of ledger_tables.sql.
SELECT height, address, balance, vote_percent, valid_vote, share_ratio, allotment FROM voter_rows
