-- The reward ledger step by step, from decoded votes and transfers to payment
-- batches and reports.  Statements about the ledger select from these tables.
WITH RECURSIVE v AS (
    SELECT id, sender_id, sender_public_key, block_height, sequence,
           json_extract(asset, '$.votes') AS votes, json_type(asset, '$.votes') AS shape
    FROM chain_txs
    WHERE (type_group = 2 AND type = 2) OR (type_group = 1 AND type = 3)
),
keys AS (SELECT generator_public_key AS pk, min(producer) AS producer FROM chain_blocks GROUP BY generator_public_key),
weighted AS (
    SELECT v.id, v.sender_id, v.sender_public_key, v.block_height, v.sequence, e.key AS name, e.value AS percent
    FROM v, unnest(map_entries(json_transform(v.votes, '"MAP(VARCHAR, DECIMAL(5,2))"'))) AS u(e)
    WHERE v.shape = 'OBJECT'
),
unvotes AS (
    SELECT id, sender_id, sender_public_key, block_height, sequence, NULL AS name, 0::DECIMAL(5,2) AS percent
    FROM v WHERE shape = 'OBJECT' AND json_array_length(json_keys(votes)) = 0
),
legacy AS (
    SELECT v.id, v.sender_id, v.sender_public_key, v.block_height, v.sequence, u.s AS entry,
           bool_or(starts_with(u.s, '+')) OVER (PARTITION BY v.id) AS has_plus
    FROM v, unnest(json_transform(v.votes, '["VARCHAR"]')) AS u(s)
    WHERE v.shape = 'ARRAY'
),
legacy_rows AS (
    SELECT DISTINCT id, sender_id, sender_public_key, block_height, sequence,
           CASE WHEN starts_with(entry, '+') THEN substr(entry, 2) END AS name,
           CASE WHEN starts_with(entry, '+') THEN 100 ELSE 0 END::DECIMAL(5,2) AS percent
    FROM legacy
    WHERE starts_with(entry, '+') OR (starts_with(entry, '-') AND NOT has_plus)
),
casts AS (
    SELECT c.id, c.sender_id, c.sender_public_key, c.block_height, c.sequence,
           coalesce(k.producer, c.name) AS candidate, c.percent
    FROM (SELECT * FROM weighted UNION ALL SELECT * FROM unvotes UNION ALL SELECT * FROM legacy_rows) c
    LEFT JOIN keys k ON k.pk = c.name
),
vote_txs AS (SELECT DISTINCT id, sender_id, block_height, sequence FROM casts),
tracked AS (SELECT height, producer FROM chain_blocks WHERE producer IN (SELECT producer FROM producers)),
latest AS (
    SELECT t.height, t.producer, x.sender_id,
           arg_max(x.id, x.block_height * 1000000 + x.sequence) AS id
    FROM tracked t JOIN vote_txs x ON x.block_height <= t.height
    GROUP BY t.height, t.producer, x.sender_id
),
roll AS (
SELECT l.height, l.producer, l.sender_id AS address, c.sender_public_key AS public_key, c.percent
FROM latest l
JOIN casts c ON c.id = l.id AND c.candidate = l.producer
),
legs AS (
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
),
locks AS (SELECT id, block_height, sender_id, recipient_id, amount FROM chain_txs WHERE type_group = 1 AND type = 8),
claims AS (
    SELECT json_extract_string(asset, '$.claim.lockTransactionId') AS lock_id, block_height
    FROM chain_txs WHERE type_group = 1 AND type = 9
),
claimed AS (
    SELECT l.* FROM locks l
    WHERE l.block_height > 0 AND EXISTS (SELECT 1 FROM claims c WHERE c.lock_id = l.id AND c.block_height > 0)
),
moves AS (
    SELECT p.address, c.height,
           c.reward - coalesce((SELECT sum(v) FROM unnest(map_values(c.donations)) AS u(v)), 0) + c.total_fee - coalesce(c.burned_fee, 0) AS delta
    FROM chain_blocks c JOIN producers p ON p.public_key = c.generator_public_key
    UNION ALL
    SELECT e.key, c.height, e.value FROM chain_blocks c, unnest(map_entries(c.donations)) AS u(e) WHERE c.donations IS NOT NULL
    UNION ALL
    SELECT recipient, block_height, amount FROM legs WHERE kind IN ('transfer', 'legacy') AND amount IS NOT NULL
    UNION ALL
    SELECT sender_id, block_height, -amount FROM legs WHERE kind IN ('transfer', 'legacy') AND amount IS NOT NULL
    UNION ALL
    SELECT recipient_id, (SELECT min(c.block_height) FROM claims c WHERE c.lock_id = l.id AND c.block_height > 0), amount FROM claimed l
    UNION ALL
    SELECT sender_id, (SELECT min(c.block_height) FROM claims c WHERE c.lock_id = l.id AND c.block_height > 0), -amount FROM claimed l
    UNION ALL
    SELECT sender_id, block_height, -fee FROM chain_txs
),
bal AS (
SELECT height, address, producer, balance, percent,
       ((balance::HUGEINT * round(percent * 100)::HUGEINT) // 10000)::BIGINT AS vote
FROM (
SELECT r.height, r.address, r.producer,
       coalesce((SELECT sum(m.delta) FROM moves m WHERE m.address = r.address AND m.height > 0 AND m.height <= r.height), 0)::BIGINT AS balance,
       r.percent
FROM roll r
)
),
firsts AS (
    SELECT producer, min(plan_idx) AS first_idx
    FROM (SELECT DISTINCT * FROM plans) p
    WHERE producer IN (SELECT producer FROM producers)
    GROUP BY producer
),
parsed AS (
    SELECT p.*, p.plan_idx = f.first_idx AS is_first,
           CASE
               WHEN regexp_full_match(trim(p.timestamp), '[0-9]+') THEN TRY_CAST(trim(p.timestamp) AS BIGINT)
               WHEN regexp_full_match(trim(p.timestamp), '.*(Z|[+-][0-9]{2}:?[0-9]{2})')
                   THEN epoch(TRY_CAST(trim(p.timestamp) AS TIMESTAMPTZ))::BIGINT
           END AS t
    FROM (SELECT DISTINCT * FROM plans) p JOIN firsts f USING (producer)
),
norm AS (
    SELECT producer, plan_idx, is_first,
           CASE WHEN is_first THEN coalesce(height, 0) ELSE height END AS height,
           CASE WHEN is_first THEN coalesce(nullif(t, 0), 0) ELSE nullif(t, 0) END AS unix_time,
           share, reserves, donations,
           mincap * 100000000 AS mincap, maxcap * 100000000 AS maxcap, blacklist,
           CASE WHEN payperiod IS NULL OR payperiod IN (0, 1, 2, 3, 4, 6, 8, 12, 24) THEN payperiod ELSE 24 END AS payperiod,
           CASE WHEN payoffset IS NULL OR payoffset BETWEEN 0 AND 23 THEN payoffset ELSE 0 END AS payoffset,
           CASE WHEN guardtime IS NULL OR guardtime BETWEEN 0 AND 59 THEN guardtime ELSE 10 END AS guardtime
    FROM parsed
),
heads AS (
    SELECT producer, share IS NOT NULL AND coalesce(len(reserves), 0) > 0 AS valid, height > 0 AS needs_placeholder
    FROM norm WHERE is_first
),
normalized AS (
    SELECT n.producer, n.plan_idx, n.height, n.unix_time, n.share, n.reserves, n.donations, n.mincap, n.maxcap,
           n.blacklist, n.payperiod, n.payoffset, n.guardtime, h.valid
    FROM norm n JOIN heads h USING (producer)
    UNION ALL
    SELECT producer, -1, 0, 0, 0.00::DECIMAL(5,2), [], NULL, NULL, NULL, NULL, NULL, NULL, NULL, valid
    FROM heads WHERE needs_placeholder
),
steps AS (
    SELECT *,
           last_value(height IGNORE NULLS) OVER w AS eff_height,
           last_value(unix_time IGNORE NULLS) OVER w AS eff_time
    FROM normalized
    WHERE valid
    WINDOW w AS (PARTITION BY producer ORDER BY plan_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
eplan AS (
SELECT b.height, b.producer,
       arg_max(share, plan_idx) FILTER (WHERE share IS NOT NULL) AS share,
           coalesce(arg_max(reserves, plan_idx) FILTER (WHERE reserves IS NOT NULL), []) AS reserves,
           coalesce(arg_max(donations, plan_idx) FILTER (WHERE donations IS NOT NULL), []) AS donations,
           coalesce(arg_max(mincap, plan_idx) FILTER (WHERE mincap IS NOT NULL), 0) AS mincap,
           nullif(arg_max(maxcap, plan_idx) FILTER (WHERE maxcap IS NOT NULL), 0) AS maxcap,
           coalesce(arg_max(blacklist, plan_idx) FILTER (WHERE blacklist IS NOT NULL), []) AS blacklist,
           coalesce(arg_max(payperiod, plan_idx) FILTER (WHERE payperiod IS NOT NULL), 24) AS payperiod,
           coalesce(arg_max(payoffset, plan_idx) FILTER (WHERE payoffset IS NOT NULL), 0) AS payoffset,
           coalesce(arg_max(guardtime, plan_idx) FILTER (WHERE guardtime IS NOT NULL), 10) AS guardtime
FROM (SELECT height, producer, timestamp FROM chain_blocks) b
JOIN steps s ON s.producer = b.producer AND s.eff_height <= b.height AND s.eff_time <= 1650000000 + b.timestamp
GROUP BY b.height, b.producer
),
starts AS (
SELECT producer, arg_min(plan_idx, plan_idx)::INTEGER AS plan_idx, arg_min(eff_height, plan_idx) AS start_height
FROM steps
WHERE share > 0 OR reserves[1].share > 0
GROUP BY producer
),
econ_src AS (
    SELECT c.*,
           coalesce((SELECT sum(v) FROM unnest(map_values(c.donations)) AS u(v)), 0) AS funds,
           coalesce(c.burned_fee, 0) AS burned,
           coalesce(p.share_earned_fees, false) AS share_fees
    FROM chain_blocks c
    LEFT JOIN producers p ON p.producer = c.producer
),
econ AS (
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
FROM econ_src
),
ledger_blocks AS (
    SELECT e.*, p.share, p.reserves, p.donations, p.mincap, p.maxcap, p.blacklist,
           coalesce((e.net::HUGEINT * round(p.share * 100)::HUGEINT) // 10000, 0)::BIGINT AS pool
    FROM econ e
    JOIN starts s ON s.producer = e.producer AND e.height >= s.start_height
    JOIN eplan p ON p.height = e.height
),
weights AS (
    SELECT b.height, b.address, b.producer, b.balance, b.percent, b.vote,
           CASE WHEN b.vote < coalesce(p.mincap, 0) OR coalesce(list_contains(p.blacklist, b.address), false) THEN 0
                WHEN p.maxcap IS NOT NULL AND p.maxcap <> 0 AND b.vote > p.maxcap THEN p.maxcap
                ELSE b.vote END::BIGINT AS valid_vote
    FROM bal b LEFT JOIN eplan p ON p.height = b.height
),
totals AS (
    SELECT l.height, coalesce(sum(w.vote), 0)::BIGINT AS votes, coalesce(sum(w.valid_vote), 0)::BIGINT AS valid_votes,
           count(w.address)::BIGINT AS voter_count
    FROM ledger_blocks l LEFT JOIN weights w ON w.height = l.height
    GROUP BY l.height
),
fee_takers AS (
    SELECT producer FROM producers WHERE reserve_gets_fees AND NOT coalesce(share_earned_fees, false)
),
reserve_rows AS (
    SELECT l.height, (u.i - 1)::INTEGER AS payee_ord, l.reserves[u.i].address AS address, l.reserves[u.i].share AS share_ratio,
           (coalesce((l.net::HUGEINT * round(l.reserves[u.i].share * 100)::HUGEINT) // 10000, 0)
            + CASE WHEN u.i = 1 AND l.producer IN (SELECT producer FROM fee_takers) THEN l.earned_fees ELSE 0 END)::BIGINT AS allotment,
           l.producer
    FROM ledger_blocks l, range(1, len(l.reserves) + 1) AS u(i)
),
donee_rows AS (
    SELECT l.height, (u.i - 1)::INTEGER AS payee_ord, l.donations[u.i].address AS address, l.donations[u.i].share AS share_ratio,
           coalesce((l.net::HUGEINT * round(l.donations[u.i].share * 100)::HUGEINT) // 10000, 0)::BIGINT AS allotment,
           l.producer
    FROM ledger_blocks l, range(1, len(l.donations) + 1) AS u(i)
),
voter_rows AS (
    SELECT w.height, w.address, w.producer, w.balance, w.percent AS vote_percent, w.valid_vote, l.share AS share_ratio,
           CASE WHEN t.valid_votes > 0 THEN (l.pool::HUGEINT * w.valid_vote::HUGEINT) // t.valid_votes ELSE 0 END::BIGINT AS allotment
    FROM weights w JOIN ledger_blocks l ON l.height = w.height JOIN totals t ON t.height = w.height
),
events AS (
    SELECT id AS transaction_id, sender_id AS address, block_height AS event_height, 'vote' AS kind, NULL::BIGINT AS spent
    FROM chain_txs WHERE (type_group = 2 AND type = 2) OR (type_group = 1 AND type = 3)
    UNION ALL
    SELECT t.id, t.sender_id, t.block_height, CASE WHEN t.type = 6 THEN 'transfer' ELSE 'legacy' END,
           (coalesce((SELECT sum(l.amount) FROM legs l WHERE l.id = t.id AND l.amount IS NOT NULL), 0) + coalesce(t.fee, 0))::BIGINT
    FROM chain_txs t
    WHERE t.type_group = 1 AND t.type IN (0, 6)
),
guarded_blocks AS (
    SELECT lb.height, lb.producer, lb.round
    FROM ledger_blocks lb JOIN producers p USING (producer)
    WHERE coalesce(p.antibot, true)
),
charged AS (
    SELECT e.*, b.producer, max(b.height) AS height
    FROM events e JOIN guarded_blocks b ON b.height < e.event_height
    GROUP BY ALL
),
attribution AS (
    SELECT c.height, c.address, c.transaction_id, c.event_height, c.kind, c.producer, c.spent
    FROM charged c
    JOIN roll r ON r.height = c.height AND r.address = c.address
    JOIN producers p ON p.producer = c.producer
    WHERE ((c.event_height - 1) // 53 + 1) - ((c.height - 1) // 53 + 1) <= 1
      AND c.address <> p.address
      AND NOT coalesce(list_contains(p.whitelist, c.address), false)
),
clawed_transfers AS (
    SELECT a.height, a.address, b.balance AS org_balance, sum(a.spent)::BIGINT AS spent,
           greatest(0, b.balance - sum(a.spent))::BIGINT AS balance
    FROM attribution a JOIN bal b USING (height, address)
    WHERE a.kind <> 'vote'
    GROUP BY a.height, a.address, b.balance
),
clawed_votes AS (
    SELECT a.height, a.address, b.percent AS org_vote_percent,
           least(b.percent, min(coalesce(c.percent, 0::DECIMAL(5,2)))) AS vote_percent
    FROM attribution a JOIN bal b USING (height, address)
    LEFT JOIN casts c ON c.id = a.transaction_id AND c.candidate = a.producer
    WHERE a.kind = 'vote'
    GROUP BY a.height, a.address, b.percent
),
hit AS (SELECT height FROM clawed_transfers UNION SELECT height FROM clawed_votes),
revised_in AS (
    SELECT w.height, w.address, coalesce(ct.balance, w.balance) AS balance, w.balance AS org_balance,
           coalesce(cv.vote_percent, w.percent) AS vote_percent, w.percent AS org_vote_percent,
           l.mincap, l.maxcap, l.blacklist, l.pool
    FROM weights w
    JOIN ledger_blocks l ON l.height = w.height
    LEFT JOIN clawed_transfers ct ON ct.height = w.height AND ct.address = w.address
    LEFT JOIN clawed_votes cv ON cv.height = w.height AND cv.address = w.address
    WHERE w.height IN (SELECT height FROM hit)
),
revised_votes AS (
    SELECT *, ((balance::HUGEINT * round(vote_percent * 100)::HUGEINT) // 10000)::BIGINT AS vote FROM revised_in
),
revised_valid AS (
    SELECT *,
           CASE WHEN vote < coalesce(mincap, 0) OR coalesce(list_contains(blacklist, address), false) THEN 0
                WHEN maxcap IS NOT NULL AND maxcap <> 0 AND vote > maxcap THEN maxcap
                ELSE vote END::BIGINT AS valid_vote
    FROM revised_votes
),
revised AS (
    SELECT r.height, r.address, r.balance, r.org_balance, r.vote_percent, r.org_vote_percent, r.valid_vote,
           CASE WHEN t.total > 0 THEN (r.pool::HUGEINT * r.valid_vote::HUGEINT) // t.total ELSE 0 END::BIGINT AS allotment
    FROM revised_valid r JOIN (SELECT height, sum(valid_vote) AS total FROM revised_valid GROUP BY height) t USING (height)
),
alloc AS (
    SELECT height, address, 0 AS payee_type, payee_ord, producer, allotment FROM reserve_rows
    UNION ALL SELECT height, address, 1, 0, producer, allotment FROM voter_rows
    UNION ALL SELECT height, address, 2, payee_ord, producer, allotment FROM donee_rows
),
alloc_times AS (SELECT a.*, e.unix_time FROM alloc a JOIN econ e USING (height)),
subs AS (
    SELECT DISTINCT transaction_id, producer, address, payee_type, period, amount, submitted_at,
           epoch(submitted_at)::BIGINT AS sub_unix
    FROM payout_submissions
),
sub_plans AS (
    SELECT s.transaction_id, s.producer, s.address, s.payee_type, s.period, s.submitted_at, s.sub_unix,
           coalesce(arg_max(st.payperiod, st.plan_idx) FILTER (WHERE st.payperiod IS NOT NULL), 24) AS payperiod,
           coalesce(arg_max(st.payoffset, st.plan_idx) FILTER (WHERE st.payoffset IS NOT NULL), 0) AS payoffset
    FROM subs s JOIN steps st ON st.producer = s.producer AND st.eff_time <= s.sub_unix
    GROUP BY ALL
),
matches AS (
    SELECT a.height, a.address, a.payee_type, a.payee_ord, s.transaction_id, s.submitted_at
    FROM alloc_times a
    JOIN sub_plans s ON s.producer = a.producer AND s.address = a.address
    WHERE a.unix_time < s.sub_unix
      AND (s.period IS NULL
           OR (s.payee_type = a.payee_type
               AND strftime(DATE '1970-01-01' + ((a.unix_time - s.payoffset * 3600) // 86400)::INTEGER, '%Y-%m-%d')
                   || '-' || (1 + ((a.unix_time - s.payoffset * 3600) % 86400) // 3600 // CASE WHEN s.payperiod = 0 THEN 24 ELSE s.payperiod END)::VARCHAR
                   = s.period))
),
marks AS (
    SELECT height, address, payee_type, payee_ord,
           arg_min(transaction_id, (epoch(submitted_at), transaction_id)) AS transaction_id,
           min(submitted_at) AS submitted_at
    FROM matches
    GROUP BY height, address, payee_type, payee_ord
),
booked AS (
    SELECT height, address, 0 AS payee_type, payee_ord, producer, 0::BIGINT AS balance, 0::BIGINT AS org_balance,
           0.00::DECIMAL(5,2) AS vote_percent, 0.00::DECIMAL(5,2) AS org_vote_percent, 0::BIGINT AS valid_vote, share_ratio, allotment
    FROM reserve_rows
    UNION ALL
    SELECT height, address, 1, 0, producer, balance, balance, vote_percent, vote_percent, valid_vote, share_ratio, allotment FROM voter_rows
    UNION ALL
    SELECT height, address, 2, payee_ord, producer, 0, 0, 0.00, 0.00, 0, share_ratio, allotment FROM donee_rows
),
adjusted AS (
SELECT a.height, a.address, a.payee_type, a.payee_ord, a.producer,
       CASE WHEN take THEN r.balance ELSE a.balance END AS balance, a.org_balance,
       CASE WHEN take THEN r.vote_percent ELSE a.vote_percent END AS vote_percent, a.org_vote_percent,
       CASE WHEN take THEN r.valid_vote ELSE a.valid_vote END AS valid_vote, a.share_ratio,
       CASE WHEN take THEN r.allotment ELSE a.allotment END AS allotment
FROM (
    SELECT b.*, r.height IS NOT NULL AND m.height IS NULL AS take
    FROM booked b
    LEFT JOIN revised r ON b.payee_type = 1 AND r.height = b.height AND r.address = b.address
    LEFT JOIN marks m ON m.height = b.height AND m.address = b.address AND m.payee_type = b.payee_type AND m.payee_ord = b.payee_ord
) a
LEFT JOIN revised r ON a.payee_type = 1 AND r.height = a.height AND r.address = a.address
),
now_t AS (SELECT max(timestamp) + 1650000000 AS now FROM chain_blocks),
present AS (
    SELECT s.producer,
           coalesce(arg_max(s.payperiod, s.plan_idx) FILTER (WHERE s.payperiod IS NOT NULL), 24) AS payperiod,
           coalesce(arg_max(s.payoffset, s.plan_idx) FILTER (WHERE s.payoffset IS NOT NULL), 0) AS payoffset
    FROM steps s
    WHERE s.eff_time <= (SELECT now FROM now_t)
    GROUP BY s.producer
),
labels AS (
    SELECT l.height, l.producer, l.unix_time,
           strftime(DATE '1970-01-01' + ((l.unix_time - p.payoffset * 3600) // 86400)::INTEGER, '%Y') AS y,
           strftime(DATE '1970-01-01' + ((l.unix_time - p.payoffset * 3600) // 86400)::INTEGER, '%m') AS m,
           strftime(DATE '1970-01-01' + ((l.unix_time - p.payoffset * 3600) // 86400)::INTEGER, '%d') AS d,
           (1 + ((l.unix_time - p.payoffset * 3600) % 86400) // 3600 // CASE WHEN p.payperiod = 0 THEN 24 ELSE p.payperiod END)::INTEGER AS q,
           ((SELECT now FROM now_t) - (((((SELECT now FROM now_t) - p.payoffset * 3600) % (CASE WHEN p.payperiod = 0 THEN 24 ELSE p.payperiod END * 3600))
                      + CASE WHEN p.payperiod = 0 THEN 24 ELSE p.payperiod END * 3600)
                     % (CASE WHEN p.payperiod = 0 THEN 24 ELSE p.payperiod END * 3600)))::BIGINT AS cutoff
    FROM ledger_blocks l JOIN present p USING (producer)
),
due AS (
    SELECT a.height, a.address, a.payee_type, a.payee_ord, a.producer, lb.y, lb.m, lb.d, lb.q, a.allotment
    FROM adjusted a
    JOIN labels lb ON lb.height = a.height AND lb.unix_time < lb.cutoff
    JOIN producers p ON p.producer = a.producer
    WHERE a.allotment > 0
      AND NOT EXISTS (SELECT 1 FROM marks m WHERE m.height = a.height AND m.address = a.address
                      AND m.payee_type = a.payee_type AND m.payee_ord = a.payee_ord)
      AND NOT (coalesce(p.exclude_self, true) AND a.address = p.address)
),
items AS (
    SELECT producer, y, m, d, q, payee_type, address, sum(allotment)::BIGINT AS amount, count(*)::BIGINT AS rows
    FROM due GROUP BY producer, y, m, d, q, payee_type, address
),
merging AS (SELECT producer, coalesce(merge_addresses, false) AS merge FROM producers),
period_orders AS (
    SELECT producer, y, m, d, q, (dense_rank() OVER (PARTITION BY producer ORDER BY y, m, d, q))::INTEGER AS order_no,
           items, amount
    FROM (
        SELECT i.producer, y, m, d, q, count(*)::BIGINT AS items, sum(amount)::BIGINT AS amount
        FROM items i JOIN merging g USING (producer) WHERE NOT g.merge
        GROUP BY i.producer, y, m, d, q
    )
),
merged_orders AS (
    SELECT i.producer, address, min(payee_type) AS payee_type, sum(amount)::BIGINT AS amount
    FROM items i JOIN merging g USING (producer) WHERE g.merge
    GROUP BY i.producer, address
),
order_rows AS (
    SELECT i.producer, o.order_no, i.y, i.m, i.d, i.q, i.payee_type, i.address, i.amount
    FROM items i JOIN period_orders o USING (producer, y, m, d, q)
    UNION ALL
    SELECT producer, 1, NULL, NULL, NULL, NULL, payee_type, address, amount FROM merged_orders
),
chunks AS (
    SELECT producer, order_no, (pos // 256)::INTEGER AS chunk, (pos % 256)::INTEGER AS position_in_chunk,
           y, m, d, q, payee_type, address, amount
    FROM (SELECT *, row_number() OVER (PARTITION BY producer, order_no ORDER BY payee_type, address) - 1 AS pos FROM order_rows)
),
memos AS (
    SELECT c.producer, c.order_no, c.chunk,
           CASE WHEN p.reward_memo IS NULL OR p.reward_memo = '' THEN c.producer || ' rewards' ELSE p.reward_memo END
           || CASE WHEN coalesce(p.reward_stamp, true) AND NOT coalesce(p.merge_addresses, false)
                   THEN ' for ' || c.y || '-' || c.m || '-' || c.d || '-' || c.q::VARCHAR || '/'
                        || (24 // CASE WHEN pr.payperiod = 0 THEN 24 ELSE pr.payperiod END)::VARCHAR
                   ELSE '' END AS memo
    FROM (SELECT DISTINCT producer, order_no, chunk, y, m, d, q FROM chunks) c
    JOIN producers p USING (producer)
    JOIN present pr USING (producer)
),
memo_units AS (
    SELECT *, (length(memo) + len(list_filter(string_split(memo, ''), lambda ch: unicode(ch) > 65535)))::INTEGER AS memo_units
    FROM memos
),
fees AS (
    SELECT c.producer, c.order_no, c.chunk, c.recipients,
           (125 + CASE WHEN coalesce(p.has_second_signature, false) THEN 64 ELSE 0 END + u.memo_units + 29 * c.recipients)::INTEGER AS size
    FROM (SELECT producer, order_no, chunk, count(*)::INTEGER AS recipients FROM chunks GROUP BY ALL) c
    JOIN memo_units u USING (producer, order_no, chunk)
    JOIN producers p USING (producer)
),
priced AS (SELECT *, ((85 + (size + 1) // 2) * 10)::BIGINT AS fee FROM fees),
payers AS (
    SELECT c.producer, c.order_no, c.chunk,
           min(c.position_in_chunk) FILTER (
               WHERE coalesce(p.reserve_pays_fees, true) AND NOT coalesce(p.merge_addresses, false)
                     AND c.payee_type = 0 AND c.amount >= f.fee) AS payer_pos
    FROM chunks c JOIN priced f USING (producer, order_no, chunk) JOIN producers p USING (producer)
    GROUP BY c.producer, c.order_no, c.chunk
),
deducted AS (
    SELECT c.producer, c.order_no, c.chunk, c.position_in_chunk, c.address, c.payee_type,
           CASE WHEN c.position_in_chunk = y.payer_pos THEN c.amount - f.fee ELSE c.amount END AS amount,
           CASE WHEN y.payer_pos IS NOT NULL THEN 'reserve' ELSE 'producer' END AS fee_payer
    FROM chunks c JOIN priced f USING (producer, order_no, chunk) JOIN payers y USING (producer, order_no, chunk)
    WHERE NOT (c.position_in_chunk IS NOT DISTINCT FROM y.payer_pos AND c.amount - f.fee = 0)
),
costs AS (
    SELECT f.producer, f.order_no, f.chunk,
           (coalesce((SELECT sum(d.amount) FROM deducted d WHERE d.producer = f.producer AND d.order_no = f.order_no AND d.chunk = f.chunk), 0) + f.fee)::BIGINT AS cost,
           row_number() OVER (PARTITION BY f.producer ORDER BY f.order_no, f.chunk) AS step
    FROM priced f
),
start_balance AS (
    SELECT p.producer, coalesce(w.balance, 0) AS balance FROM producers p LEFT JOIN wallets w ON w.address = p.address
),
fold AS (
    SELECT c.producer, c.step, c.order_no, c.chunk, c.cost, c.cost <= s.balance AS funded,
           CASE WHEN c.cost <= s.balance THEN s.balance - c.cost ELSE s.balance END AS balance_after
    FROM costs c JOIN start_balance s USING (producer) WHERE c.step = 1
    UNION ALL
    SELECT c.producer, c.step, c.order_no, c.chunk, c.cost, c.cost <= f.balance_after,
           CASE WHEN c.cost <= f.balance_after THEN f.balance_after - c.cost ELSE f.balance_after END
    FROM fold f JOIN costs c ON c.producer = f.producer AND c.step = f.step + 1
),
settled_rows AS (
    SELECT m.height, m.address, m.payee_type, m.payee_ord, m.transaction_id, (1650000000 + b.timestamp)::BIGINT AS settled
    FROM marks m JOIN chain_txs t ON t.id = m.transaction_id JOIN chain_blocks b ON b.height = t.block_height
),
reverted_ids AS (
    SELECT transaction_id FROM (SELECT DISTINCT * FROM node_events) e
    WHERE transaction_id IS NOT NULL AND kind IN ('transaction.applied', 'transaction.reverted')
    GROUP BY transaction_id HAVING arg_max(kind, seq) = 'transaction.reverted'
),
unsettled_rows AS (
    SELECT height, address, payee_type, payee_ord, transaction_id AS old_transaction_id
    FROM marks WHERE transaction_id IN (SELECT transaction_id FROM reverted_ids)
),
ledger_rows AS (
    SELECT a.height, a.address, a.payee_type, a.payee_ord, a.producer, a.balance, a.org_balance, a.vote_percent,
           a.org_vote_percent, a.valid_vote, a.share_ratio, a.allotment,
           CASE WHEN u.height IS NULL THEN m.transaction_id END AS transaction_id,
           CASE WHEN u.height IS NULL THEN s.settled END AS settled
    FROM adjusted a
    LEFT JOIN marks m ON m.height = a.height AND m.address = a.address AND m.payee_type = a.payee_type AND m.payee_ord = a.payee_ord
    LEFT JOIN settled_rows s ON s.height = a.height AND s.address = a.address AND s.payee_type = a.payee_type AND s.payee_ord = a.payee_ord
    LEFT JOIN unsettled_rows u ON u.height = a.height AND u.address = a.address AND u.payee_type = a.payee_type AND u.payee_ord = a.payee_ord
),
forged AS (
    SELECT l.height, l.round, l.producer, l.unix_time - 1650000000 AS timestamp, l.unix_time, l.reward, l.funds,
           l.total_fee AS fees, l.burned AS burned_fees, t.votes, coalesce(v.valid, 0)::BIGINT AS valid_votes,
           t.valid_votes AS org_valid_votes, t.voter_count
    FROM ledger_blocks l JOIN totals t USING (height)
    LEFT JOIN (SELECT height, sum(valid_vote) AS valid FROM adjusted WHERE payee_type = 1 GROUP BY height) v USING (height)
),
blocks_v AS (
    SELECT height, round, producer, unix_time,
           strftime(make_timestamp(unix_time * 1000000), '%Y-%m-%d %H:%M:%S') AS time,
           (reward::DECIMAL(38,8) * 0.00000001)::DECIMAL(19,8) AS reward,
           (funds::DECIMAL(38,8) * 0.00000001)::DECIMAL(19,8) AS funds,
           (fees::DECIMAL(38,8) * 0.00000001)::DECIMAL(19,8) AS fees,
           (burned_fees::DECIMAL(38,8) * 0.00000001)::DECIMAL(19,8) AS burned_fees,
           ((reward - funds)::DECIMAL(38,8) * 0.00000001)::DECIMAL(19,8) AS earned_rewards,
           ((fees - burned_fees)::DECIMAL(38,8) * 0.00000001)::DECIMAL(19,8) AS earned_fees,
           ((reward - funds + fees - burned_fees)::DECIMAL(38,8) * 0.00000001)::DECIMAL(19,8) AS net_reward,
           (valid_votes::DECIMAL(38,8) * 0.00000001)::DECIMAL(19,8) AS valid_votes,
           voter_count
    FROM forged
),
alloc_v AS (
    SELECT height, address, payee_type, payee_ord,
           (balance::DECIMAL(38,8) * 0.00000001)::DECIMAL(19,8) AS balance, vote_percent,
           round(balance::DECIMAL(38,0) * vote_percent * 0.0000000001, 8)::DECIMAL(19,8) AS vote,
           (valid_vote::DECIMAL(38,8) * 0.00000001)::DECIMAL(19,8) AS valid_vote, share_ratio,
           (allotment::DECIMAL(38,8) * 0.00000001)::DECIMAL(19,8) AS allotment, transaction_id,
           CASE WHEN settled IS NOT NULL THEN strftime(make_timestamp(settled * 1000000), '%Y-%m-%d %H:%M:%S') END AS settled_time
    FROM ledger_rows
),
ledger_v AS (
    SELECT a.height, a.address, a.payee_type, a.payee_ord, b.round, b.producer, b.time, b.net_reward, a.allotment,
           a.transaction_id, a.settled_time
    FROM alloc_v a LEFT JOIN blocks_v b USING (height)
),
audit AS (
    SELECT r.height, r.address, r.payee_type, r.payee_ord, r.producer, f.unix_time, r.allotment,
           CASE WHEN f.org_valid_votes = 0 THEN NULL
                ELSE (sign(n.num) * ((2 * abs(n.num) + n.den) // (2 * n.den)))::BIGINT END AS org_allotment,
           r.balance < r.org_balance OR r.vote_percent < r.org_vote_percent AS lowered
    FROM ledger_rows r JOIN forged f USING (height),
    LATERAL (SELECT (f.reward - f.funds)::HUGEINT * round(r.share_ratio * 100)::HUGEINT * r.org_balance::HUGEINT
                        * round(r.org_vote_percent * 100)::HUGEINT AS num,
                    100000000::HUGEINT * greatest(f.org_valid_votes, 1)::HUGEINT AS den) n
),
last_paid AS (
    SELECT producer, arg_max(round, (round, settled, height, transaction_id)) AS round,
           arg_max(height, (round, settled, height, transaction_id)) AS height,
           arg_max(transaction_id, (round, settled, height, transaction_id)) AS transaction_id,
           arg_max(settled, (round, settled, height, transaction_id)) AS settled
    FROM (SELECT r.*, f.round FROM ledger_rows r JOIN forged f USING (height) WHERE r.settled IS NOT NULL)
    GROUP BY producer
),
range_t AS (SELECT min(timestamp) + 1650000000 AS t0, max(timestamp) + 1650000001 AS t1 FROM chain_blocks),
voter_hist AS (
    SELECT r.producer, r.address, r.height, r.valid_vote, r.vote_percent, f.unix_time,
           coalesce(lead(r.valid_vote) OVER (PARTITION BY r.producer, r.address ORDER BY r.height), 0) AS next_vote
    FROM ledger_rows r JOIN forged f USING (height)
    WHERE r.payee_type = 1
),
commitment AS (
    SELECT producer, address, count(*)::BIGINT AS blocks, count(*) FILTER (WHERE valid_vote <= next_vote)::BIGINT AS not_reduced,
           (count(*) - count(*) FILTER (WHERE valid_vote <= next_vote))::BIGINT AS vote_changes
    FROM voter_hist
    WHERE unix_time >= (SELECT t0 FROM range_t) AND unix_time < (SELECT t1 FROM range_t) AND vote_percent > 0
    GROUP BY producer, address
),
tip_t AS (SELECT max(height) AS tip, min(timestamp) AS t_first, max(timestamp) AS t_last FROM chain_blocks),
event_blocks AS (
    SELECT block_id, arg_max(kind, seq) AS kind, arg_max(height, seq) AS height
    FROM (SELECT DISTINCT * FROM node_events) WHERE kind IN ('block.applied', 'block.reverted') GROUP BY block_id
),
live_blocks AS (SELECT block_id, height FROM event_blocks WHERE kind = 'block.applied'),
list_parsed AS (
    SELECT list_name, payload,
           json_valid(payload) AS is_json,
           CASE WHEN json_valid(payload) THEN json_type(payload) END AS shape
    FROM address_lists
),
list_arrays AS (
    SELECT list_name, is_json, shape,
           CASE WHEN shape = 'ARRAY' THEN json_array_length(payload) END AS n,
           CASE WHEN shape = 'ARRAY' THEN json_transform(payload, '["VARCHAR"]') END AS items
    FROM list_parsed
),
list_checked AS (
    SELECT list_name, n,
           CASE
               WHEN NOT is_json THEN 'not_json'
               WHEN shape <> 'ARRAY' THEN 'not_array'
               WHEN n = 0 THEN 'empty'
               WHEN len(list_filter(items, lambda x: x IS NULL OR length(x) <> 34)) > 0 THEN 'bad_length'
               WHEN len(list_distinct(items)) < len(items) THEN 'duplicate'
           END AS reason
    FROM list_arrays
),
list_status AS (
SELECT list_name, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason, n::INTEGER AS n_addresses
FROM list_checked
),
chosen_list AS (
    SELECT c.list_name FROM list_status c JOIN list_arrays a USING (list_name)
    WHERE c.status = 'ok' ORDER BY c.n_addresses DESC, c.list_name LIMIT 1
),
list_addresses AS (
    SELECT DISTINCT u.x AS address FROM list_arrays a, unnest(a.items) AS u(x) WHERE a.list_name IN (SELECT list_name FROM chosen_list)
),
vote_seq AS (
    SELECT id, sender_id, block_height,
           lag(id) OVER (PARTITION BY sender_id ORDER BY block_height, sequence, id) AS prev_id
    FROM vote_txs
),
named AS (SELECT id, candidate AS producer, percent FROM casts WHERE candidate IN (SELECT producer FROM producers)),
churn_pairs AS (
    SELECT s.id, s.prev_id, s.block_height, c.producer FROM vote_seq s JOIN named c ON c.id = s.id
    UNION
    SELECT s.id, s.prev_id, s.block_height, p.producer FROM vote_seq s JOIN named p ON p.id = s.prev_id
),
churn AS (
    SELECT x.block_height, x.producer, coalesce(c.percent, 0) AS cur, coalesce(p.percent, 0) AS prev
    FROM churn_pairs x
    LEFT JOIN named c ON c.id = x.id AND c.producer = x.producer
    LEFT JOIN named p ON p.id = x.prev_id AND p.producer = x.producer
),
tip_voters AS (
    SELECT x.sender_id AS address, arg_max(x.id, x.block_height * 1000000 + x.sequence) AS id
    FROM vote_txs x WHERE x.block_height <= (SELECT tip FROM tip_t) GROUP BY x.sender_id
),
replay AS (
    SELECT c.candidate AS producer, t.address, c.percent,
           coalesce((SELECT sum(m.delta) FROM moves m WHERE m.address = t.address AND m.height > 0
                     AND m.height <= (SELECT tip FROM tip_t)), 0)::BIGINT AS balance
    FROM tip_voters t JOIN casts c ON c.id = t.id
    WHERE c.candidate IN (SELECT producer FROM producers) AND c.percent > 0
),
snapshot AS (
    SELECT p.producer, w.address, w.balance, e.value AS percent
    FROM wallets w, unnest(map_entries(w.votes)) AS u(e)
    JOIN producers p ON e.key = p.producer OR e.key = p.public_key
    WHERE w.votes IS NOT NULL AND e.value > 0
)
