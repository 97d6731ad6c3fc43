-- Block income of each tracked producer, matched by generator public key, over the whole chain.
SELECT p.producer, p.address, count(*)::BIGINT AS blocks,
       sum(c.reward - coalesce((SELECT sum(v) FROM unnest(map_values(c.donations)) AS u(v)), 0)
           + c.total_fee - coalesce(c.burned_fee, 0))::BIGINT AS income
FROM chain_blocks c
JOIN producers p ON p.public_key = c.generator_public_key
WHERE c.height > 0
GROUP BY p.producer, p.address
