-- The booked ledger: reserve, voter and donee rows of every ledger block.
-- Reads the tables of ledger_tables.sql.
SELECT height, address, 0 AS payee_type, payee_ord, producer, 0::BIGINT AS balance, 0::BIGINT AS org_balance,
       0.00::DECIMAL(5,2) AS vote_percent, 0.00::DECIMAL(5,2) AS org_vote_percent, 0::BIGINT AS valid_vote, share_ratio, allotment,
       NULL::VARCHAR AS transaction_id, NULL::BIGINT AS settled
FROM reserve_rows
UNION ALL
SELECT height, address, 1, 0, producer, balance, balance, vote_percent, vote_percent, valid_vote, share_ratio, allotment, NULL, NULL
FROM voter_rows
UNION ALL
SELECT height, address, 2, payee_ord, producer, 0, 0, 0.00, 0.00, 0, share_ratio, allotment, NULL, NULL
FROM donee_rows
