-- Marked rows whose payout transaction was last seen reverted, returned to the bill.
-- Reads the tables of ledger_tables.sql.
SELECT height, address, payee_type, payee_ord, old_transaction_id, NULL::VARCHAR AS transaction_id, NULL::BIGINT AS settled FROM unsettled_rows
