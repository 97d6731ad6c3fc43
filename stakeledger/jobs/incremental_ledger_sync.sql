-- The forged blocks after catching up from a ledger built on the first half of the chain: a full rebuild.
-- Reads the tables of ledger_tables.sql.
SELECT height, producer, valid_votes, voter_count FROM forged
