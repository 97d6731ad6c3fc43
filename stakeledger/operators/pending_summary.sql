-- Per producer, ledger blocks above the last paid height: rounds, heights and money totals.
-- Reads the tables of ledger_tables.sql.
SELECT f.producer, min(f.round) AS first_round, max(f.round) AS last_round, count(*)::BIGINT AS round_count,
       min(f.height) AS first_height, max(f.height) AS last_height, count(*)::BIGINT AS blocks,
       sum(f.reward)::BIGINT AS reward, sum(f.funds)::BIGINT AS funds, sum(f.fees)::BIGINT AS fees, sum(f.burned_fees)::BIGINT AS burned_fees,
       coalesce(sum(a.r), 0)::BIGINT AS reserve_total, coalesce(sum(a.v), 0)::BIGINT AS voter_total, coalesce(sum(a.d), 0)::BIGINT AS donee_total
FROM forged f
LEFT JOIN last_paid lp ON lp.producer = f.producer
LEFT JOIN starts s ON s.producer = f.producer
LEFT JOIN (SELECT height, sum(allotment) FILTER (WHERE payee_type = 0) AS r, sum(allotment) FILTER (WHERE payee_type = 1) AS v,
                  sum(allotment) FILTER (WHERE payee_type = 2) AS d FROM ledger_rows GROUP BY height) a ON a.height = f.height
WHERE f.height > coalesce(lp.height, s.start_height)
GROUP BY f.producer
