-- Per producer, the highest ledger block (tip 0 for an empty ledger).
-- Reads the tables of ledger_tables.sql.
SELECT p.producer, coalesce(t.height, 0) AS tip_height, t.round, t.timestamp, t.valid_votes
FROM producers p LEFT JOIN (SELECT producer, max(height) AS height, arg_max(round, height) AS round, arg_max(timestamp, height) AS timestamp,
                                   arg_max(valid_votes, height) AS valid_votes FROM forged GROUP BY producer) t USING (producer)
