-- Per block: round, protocol funds, earned fees and the net reward to share.
WITH b AS (
    SELECT c.*,
           coalesce((SELECT sum(v) FROM unnest(map_values(c.donations)) AS u(v)), 0) AS funds,
           coalesce(c.burned_fee, 0) AS burned,
           coalesce(p.share_earned_fees, false) AS share_fees
    FROM chain_blocks c
    LEFT JOIN producers p ON p.producer = c.producer
)
SELECT height,
       ((height - 1) // 53 + 1)::BIGINT AS round,
       producer,
       (1650000000 + timestamp)::BIGINT AS unix_time,
       reward,
       funds::BIGINT AS funds,
       total_fee,
       burned::BIGINT AS burned,
       (total_fee - burned)::BIGINT AS earned_fees,
       (reward - funds + CASE WHEN share_fees THEN total_fee - burned ELSE 0 END)::BIGINT AS net
FROM b
