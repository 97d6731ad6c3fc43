-- The plan in force at every block of a valid tracked producer: each field from the last active listed plan setting it.
WITH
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
)
,
steps AS (
    SELECT *,
           last_value(height IGNORE NULLS) OVER w AS eff_height,
           last_value(unix_time IGNORE NULLS) OVER w AS eff_time
    FROM normalized
    WHERE valid
    WINDOW w AS (PARTITION BY producer ORDER BY plan_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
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
