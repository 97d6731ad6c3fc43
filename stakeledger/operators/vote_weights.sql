-- Valid vote of every voter-roll entry after caps and blacklist.
-- Reads the tables of ledger_tables.sql.
SELECT height, address, vote, valid_vote FROM weights
