-- Every ledger row of each producer's last paid round.
-- Reads the tables of ledger_tables.sql.
SELECT v.height, v.address, v.payee_type, v.payee_ord, v.producer, v.round, v.allotment, v.transaction_id
FROM ledger_v v JOIN last_paid p ON p.producer = v.producer AND p.round = v.round
