-- Each voter's transfer or vote charged to its producer's latest earlier ledger block within one round.
-- Reads the tables of ledger_tables.sql.
SELECT height, address, transaction_id, event_height, kind FROM attribution
