-- Each producer's highest block, its block count, and the chain tip.
SELECT producer,
       max(height) AS last_height,
       arg_max(timestamp, height) AS last_timestamp,
       arg_max(block_id, height) AS last_block_id,
       count(*)::BIGINT AS blocks,
       (SELECT max(height) FROM chain_blocks) AS tip_height
FROM chain_blocks
GROUP BY producer
