-- Every item of every payment batch with memo, fee, fee payer and funding; producers with payments off get none.
-- Reads the tables of ledger_tables.sql.
SELECT d.producer, d.order_no, d.chunk, d.position_in_chunk, d.address, d.payee_type, d.amount, u.memo, f.fee, d.fee_payer, x.funded
FROM deducted d
JOIN memo_units u USING (producer, order_no, chunk)
JOIN priced f USING (producer, order_no, chunk)
JOIN fold x USING (producer, order_no, chunk)
JOIN present p USING (producer)
WHERE p.payperiod <> 0
