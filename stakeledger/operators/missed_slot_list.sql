-- Missed slots of the producer that missed the most slots (the smallest name among ties).
WITH top AS (
    SELECT producer FROM missed_slots GROUP BY producer ORDER BY count(*) DESC, producer LIMIT 1
)
SELECT m.timestamp, m.round, m.height, m.producer
FROM missed_slots m JOIN top USING (producer)
