-- Per producer, the ten largest valid votes at its latest ledger block and their share of that block's total.
-- Reads the tables of ledger_tables.sql.
SELECT producer, rank::INTEGER AS rank, address, valid_vote,
       CASE WHEN total > 0 THEN round(valid_vote::DECIMAL(38,0) / total::DECIMAL(38,0), 6) END::DECIMAL(9,6) AS share_of_total
FROM (
    SELECT w.producer, w.address, w.valid_vote,
           row_number() OVER (PARTITION BY w.producer ORDER BY w.valid_vote DESC, w.address) AS rank,
           sum(w.valid_vote) OVER (PARTITION BY w.producer) AS total
    FROM weights w
    JOIN (SELECT producer, max(height) AS height FROM forged GROUP BY producer) t ON t.producer = w.producer AND t.height = w.height
)
WHERE rank <= 10
