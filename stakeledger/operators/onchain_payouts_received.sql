-- Value each tracked producer's address sent on chain, per recipient.
WITH legs AS (
    SELECT t.id, t.block_height, t.sender_id,
           json_extract_string(t.asset, '$.transfers[' || i || '].recipientId') AS recipient,
           TRY_CAST(json_extract_string(t.asset, '$.transfers[' || i || '].amount') AS BIGINT) AS amount,
           'transfer' AS kind
    FROM chain_txs t,
         range(coalesce(CASE WHEN json_type(t.asset, '$.transfers') = 'ARRAY'
                             THEN json_array_length(t.asset, '$.transfers')::BIGINT END, 0)) AS r(i)
    WHERE t.type_group = 1 AND t.type = 6
    UNION ALL
    SELECT id, block_height, sender_id, recipient_id, amount, CASE WHEN type = 0 THEN 'legacy' ELSE 'lock' END
    FROM chain_txs WHERE type_group = 1 AND type IN (0, 8)
)
SELECT p.producer, l.recipient AS address, count(DISTINCT l.id)::BIGINT AS txs, sum(l.amount)::BIGINT AS amount,
       min(l.block_height) AS first_height, max(l.block_height) AS last_height
FROM legs l JOIN producers p ON p.address = l.sender_id
WHERE l.amount IS NOT NULL
GROUP BY p.producer, l.recipient
