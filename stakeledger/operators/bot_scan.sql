-- Anti-bot measures over all ledger rows of the accepted uploaded list with the most addresses.
-- Reads the tables of ledger_tables.sql.
SELECT producer, address, count(*)::BIGINT AS rows, sum(org_allotment)::BIGINT AS org_allotment, sum(allotment)::BIGINT AS allotment
FROM audit
WHERE address IN (SELECT address FROM list_addresses)
  AND unix_time >= (SELECT t0 FROM range_t) AND unix_time < (SELECT t1 FROM range_t)
GROUP BY producer, address
