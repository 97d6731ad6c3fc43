-- Current voters of each tracked producer from the wallet snapshot; votes by username and by public key add up.
WITH named AS (
    SELECT p.producer, w.address, w.balance, sum(e.value)::DECIMAL(5,2) AS percent
    FROM wallets w, unnest(map_entries(w.votes)) AS u(e)
    JOIN producers p ON e.key = p.producer OR e.key = p.public_key
    WHERE w.votes IS NOT NULL AND e.value > 0
    GROUP BY p.producer, w.address, w.balance
)
SELECT producer, address, balance, percent, ((balance::HUGEINT * round(percent * 100)::HUGEINT) // 10000)::BIGINT AS vote
FROM named
