-- The ledger rows of each producer's latest round.
-- Reads the tables of ledger_tables.sql.
SELECT height, address, payee_type, payee_ord, round, producer, allotment FROM ledger_v v
WHERE round = (SELECT max(round) FROM forged f WHERE f.producer = v.producer)
