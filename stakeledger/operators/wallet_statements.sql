-- Every wallet's entries in chain order with the balance after each; what a block pays comes last in it.
-- Reads the tables of ledger_tables.sql.
WITH first_claims AS (
    SELECT json_extract_string(asset, '$.claim.lockTransactionId') AS lock_id, arg_min(struct_pack(h := block_height, s := sequence, i := id), (block_height, sequence, id)) AS c
    FROM chain_txs WHERE type_group = 1 AND type = 9
    GROUP BY ALL
),
touched AS (
    SELECT sender_id AS address, block_height AS height, sequence, id, -fee AS d FROM chain_txs
    UNION ALL
    SELECT unnest([l.recipient, l.sender_id]), t.block_height, t.sequence, t.id, unnest([l.amount, -l.amount])
    FROM legs l JOIN chain_txs t ON t.id = l.id WHERE l.kind <> 'lock' AND l.amount IS NOT NULL
    UNION ALL
    SELECT unnest([k.recipient_id, k.sender_id]), f.c.h, f.c.s, f.c.i, unnest([coalesce(k.amount, 0), -coalesce(k.amount, 0)])
    FROM locks k JOIN first_claims f ON f.lock_id = k.id
    UNION ALL
    SELECT p.address, e.height, NULL, NULL, e.reward - e.funds + e.total_fee - e.burned
    FROM econ e JOIN chain_blocks b ON b.height = e.height JOIN producers p ON p.public_key = b.generator_public_key
    UNION ALL
    SELECT e.key, c.height, NULL, NULL, coalesce(e.value, 0) FROM chain_blocks c, unnest(map_entries(c.donations)) AS u(e)
),
entries AS (
    SELECT address, height, sequence, id, sum(d)::BIGINT AS change FROM touched WHERE address IS NOT NULL GROUP BY ALL
)
SELECT address, height, sequence, id, change,
       (sum(change) OVER (PARTITION BY address ORDER BY height, sequence NULLS LAST, id NULLS LAST ROWS UNBOUNDED PRECEDING))::BIGINT AS balance
FROM entries
