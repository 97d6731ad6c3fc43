-- Transfer legs: one row per element of a multi-leg transfer, and one per legacy transfer or lock.
WITH multi AS (
    SELECT t.id, i::INTEGER AS leg, t.block_height, t.sender_id,
           json_extract_string(t.asset, '$.transfers[' || i || '].recipientId') AS recipient,
           TRY_CAST(json_extract_string(t.asset, '$.transfers[' || i || '].amount') AS BIGINT) AS amount,
           'transfer' AS kind
    FROM chain_txs t,
         range(coalesce(CASE WHEN json_type(t.asset, '$.transfers') = 'ARRAY'
                             THEN json_array_length(t.asset, '$.transfers')::BIGINT END, 0)) AS r(i)
    WHERE t.type_group = 1 AND t.type = 6
),
single AS (
    SELECT id, -1 AS leg, block_height, sender_id, recipient_id AS recipient, amount,
           CASE WHEN type = 0 THEN 'legacy' ELSE 'lock' END AS kind
    FROM chain_txs
    WHERE type_group = 1 AND type IN (0, 8)
)
SELECT * FROM multi WHERE amount IS NOT NULL
UNION ALL
SELECT * FROM single WHERE amount IS NOT NULL
