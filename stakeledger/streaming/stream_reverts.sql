-- Per height with a reverted tracked block: reverted block ids, the live block and ledger rows after the feed.
-- Reads the tables of ledger_tables.sql.
SELECT r.height, r.reverted, l.block_id, coalesce(n.rows, 0)::BIGINT AS rows
FROM (
    SELECT height, count(DISTINCT block_id)::BIGINT AS reverted
    FROM (SELECT block_id, arg_max(height, seq) AS height, arg_max(producer, seq) AS producer,
                 bool_or(kind = 'block.reverted') AS was_reverted
          FROM (SELECT DISTINCT * FROM node_events) WHERE kind IN ('block.applied', 'block.reverted') GROUP BY block_id)
    WHERE was_reverted AND producer IN (SELECT producer FROM producers)
    GROUP BY height
) r
LEFT JOIN (SELECT height, min(block_id) AS block_id FROM live_blocks GROUP BY height) l USING (height)
LEFT JOIN (SELECT height, count(*) AS rows FROM booked
           WHERE height IN (SELECT b.height FROM chain_blocks b JOIN live_blocks lb ON lb.block_id = b.block_id AND lb.height = b.height)
           GROUP BY height) n USING (height)
