-- Current voters from the wallet snapshot beside those replayed from history at the tip.
-- Reads the tables of ledger_tables.sql.
SELECT coalesce(s.producer, r.producer) AS producer, coalesce(s.address, r.address) AS address,
       s.balance AS snapshot_balance, r.balance AS replay_balance, s.percent AS snapshot_percent, r.percent AS replay_percent,
       CASE WHEN r.producer IS NULL THEN 'snapshot_only' WHEN s.producer IS NULL THEN 'replay_only'
            WHEN s.balance = r.balance AND s.percent = r.percent THEN 'both_equal' ELSE 'both_differ' END AS status
FROM snapshot s FULL JOIN replay r ON r.producer = s.producer AND r.address = s.address
