-- Per producer and UTC day: blocks, income and its split among reserves, voters and donees.
-- Reads the tables of ledger_tables.sql.
SELECT f.producer, (DATE '1970-01-01' + (f.unix_time // 86400)::INTEGER) AS day, count(*)::BIGINT AS blocks,
       sum(f.reward)::BIGINT AS reward, sum(f.funds)::BIGINT AS funds, sum(e.net)::BIGINT AS net,
       coalesce(sum(a.r), 0)::BIGINT AS reserve_total, coalesce(sum(a.v), 0)::BIGINT AS voter_total, coalesce(sum(a.d), 0)::BIGINT AS donee_total,
       (sum(e.net) - coalesce(sum(a.r), 0) - coalesce(sum(a.v), 0) - coalesce(sum(a.d), 0))::BIGINT AS unallocated
FROM forged f JOIN econ e USING (height)
LEFT JOIN (SELECT height, sum(allotment) FILTER (WHERE payee_type = 0) AS r, sum(allotment) FILTER (WHERE payee_type = 1) AS v,
                  sum(allotment) FILTER (WHERE payee_type = 2) AS d FROM adjusted GROUP BY height) a ON a.height = f.height
GROUP BY f.producer, day
