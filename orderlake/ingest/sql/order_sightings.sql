-- uses: all_records, delivery_outcomes
-- Stored orders, valid page orders and accepted deliveries.
SELECT * FROM all_records
WHERE entity = 'orders' AND fault IS NULL
  AND (origin <> 'webhook' OR arrival IN (SELECT arrival_seq FROM delivery_outcomes WHERE outcome = 'processed'))
