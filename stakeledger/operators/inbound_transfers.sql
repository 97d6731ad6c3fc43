-- Transfer value received per address over the whole chain, locks, claims and refunds excluded.
WITH legs AS (
    SELECT t.block_height, json_extract_string(t.asset, '$.transfers[' || i || '].recipientId') AS recipient,
           TRY_CAST(json_extract_string(t.asset, '$.transfers[' || i || '].amount') AS BIGINT) AS amount
    FROM chain_txs t,
         range(coalesce(CASE WHEN json_type(t.asset, '$.transfers') = 'ARRAY'
                             THEN json_array_length(t.asset, '$.transfers')::BIGINT END, 0)) AS r(i)
    WHERE t.type_group = 1 AND t.type = 6
    UNION ALL
    SELECT block_height, recipient_id, amount FROM chain_txs WHERE type_group = 1 AND type = 0
)
SELECT recipient AS address, count(*)::BIGINT AS legs, sum(amount)::BIGINT AS amount
FROM legs
WHERE amount IS NOT NULL AND block_height > 0
GROUP BY recipient
