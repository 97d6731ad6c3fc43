-- Newest voter row per producer and address.
-- Reads the tables of ledger_tables.sql.
SELECT producer, address, max(height) AS height, arg_max(balance, height) AS balance, arg_max(org_balance, height) AS org_balance,
       arg_max(vote_percent, height) AS vote_percent, arg_max(valid_vote, height) AS valid_vote, arg_max(allotment, height) AS allotment
FROM ledger_rows WHERE payee_type = 1 GROUP BY producer, address
