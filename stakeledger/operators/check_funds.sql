-- Which batches the producer's wallet funds, trying each in order and skipping the unaffordable.
-- Reads the tables of ledger_tables.sql.
SELECT producer, order_no, chunk, cost, funded, balance_after FROM fold
