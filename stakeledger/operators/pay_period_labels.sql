-- Each ledger block's pay period under the plan in force at the newest block, and whether it has closed.
-- Reads the tables of ledger_tables.sql.
SELECT height, producer, y, m, d, q, cutoff, unix_time < cutoff AS closed FROM labels
