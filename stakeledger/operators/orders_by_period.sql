-- One pay order per period of each non-merging producer.
-- Reads the tables of ledger_tables.sql.
SELECT producer, y, m, d, q, order_no, items, amount FROM period_orders
