-- The ledger after clawback: unpaid voter rows take the recomputed values.
-- Reads the tables of ledger_tables.sql.
SELECT a.height, a.address, a.payee_type, a.payee_ord, a.producer,
       CASE WHEN take THEN r.balance ELSE a.balance END AS balance, a.org_balance,
       CASE WHEN take THEN r.vote_percent ELSE a.vote_percent END AS vote_percent, a.org_vote_percent,
       CASE WHEN take THEN r.valid_vote ELSE a.valid_vote END AS valid_vote, a.share_ratio,
       CASE WHEN take THEN r.allotment ELSE a.allotment END AS allotment
FROM (
    SELECT b.*, r.height IS NOT NULL AND m.height IS NULL AS take
    FROM booked b
    LEFT JOIN revised r ON b.payee_type = 1 AND r.height = b.height AND r.address = b.address
    LEFT JOIN marks m ON m.height = b.height AND m.address = b.address AND m.payee_type = b.payee_type AND m.payee_ord = b.payee_ord
) a
LEFT JOIN revised r ON a.payee_type = 1 AND r.height = a.height AND r.address = a.address
