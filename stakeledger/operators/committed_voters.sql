-- Voters that never reduced their vote and already voted at the range's first block.
-- Reads the tables of ledger_tables.sql.
SELECT c.producer, c.address, r.valid_vote
FROM commitment c
JOIN (SELECT producer, min(height) AS first FROM forged WHERE unix_time >= (SELECT t0 FROM range_t) GROUP BY producer) f USING (producer)
JOIN ledger_rows r ON r.producer = c.producer AND r.address = c.address AND r.height = f.first AND r.payee_type = 1
WHERE c.vote_changes = 0 AND r.valid_vote > 0
