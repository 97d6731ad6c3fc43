-- The forged blocks left after rolling back from the round holding the middle height.
-- Reads the tables of ledger_tables.sql.
SELECT height, producer, valid_votes FROM forged
WHERE height < (((SELECT tip FROM tip_t) // 2 - 1) // 53) * 53 + 1
