-- Heights at which a tracked producer's plan in force differs from its previous block's.
-- Reads the tables of ledger_tables.sql.
SELECT producer, height, prev_height FROM (
    SELECT producer, height, lag(height) OVER w AS prev_height,
           (share, reserves, donations, mincap, maxcap, blacklist, payperiod, payoffset, guardtime)
               IS DISTINCT FROM lag((share, reserves, donations, mincap, maxcap, blacklist, payperiod, payoffset, guardtime)) OVER w AS changed
    FROM eplan
    WINDOW w AS (PARTITION BY producer ORDER BY height)
)
WHERE prev_height IS NULL OR changed
