-- Each address's newest ledger row of any payee type, per producer.
-- Reads the tables of ledger_tables.sql.
SELECT producer, address, arg_max(height, (height, payee_type, payee_ord)) AS height,
       arg_max(payee_type, (height, payee_type, payee_ord)) AS payee_type, arg_max(payee_ord, (height, payee_type, payee_ord)) AS payee_ord,
       arg_max(allotment, (height, payee_type, payee_ord)) AS allotment, arg_max(balance, (height, payee_type, payee_ord)) AS balance
FROM ledger_rows GROUP BY producer, address
