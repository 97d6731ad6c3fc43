-- Missed slots below the tip in rounds where the producer forged nothing.
SELECT m.timestamp, m.round, m.height, m.producer
FROM missed_slots m
WHERE m.height < (SELECT max(height) + 1 FROM chain_blocks)
  AND NOT EXISTS (
      SELECT 1 FROM chain_blocks b
      WHERE b.producer = m.producer AND (b.height - 1) // 53 + 1 = m.round
  )
