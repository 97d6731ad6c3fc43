-- Status of a ledger stored from the first half of the chain against the whole chain.
-- Reads the tables of ledger_tables.sql.
SELECT p.producer, t.tip_height, c.chain_last_height,
       CASE WHEN t.tip_height IS NULL THEN 'empty' WHEN t.tip_height = c.chain_last_height THEN 'current' ELSE 'behind' END AS status,
       NULL::BIGINT AS purge_from
FROM producers p
LEFT JOIN (SELECT producer, max(height) AS tip_height FROM forged WHERE height <= (SELECT tip FROM tip_t) // 2 GROUP BY producer) t USING (producer)
LEFT JOIN (SELECT producer, max(height) AS chain_last_height FROM chain_blocks GROUP BY producer) c USING (producer)
