-- Protocol donations per receiving address over the whole chain.
SELECT e.key AS address, count(*)::BIGINT AS blocks, sum(e.value)::BIGINT AS amount
FROM chain_blocks c, unnest(map_entries(c.donations)) AS u(e)
WHERE c.height > 0 AND c.donations IS NOT NULL
GROUP BY e.key
