WITH holders AS (
  SELECT holder, min(holder_id) AS holder_id FROM (
    SELECT holder, row_number() OVER (ORDER BY seq) - 1 AS holder_id FROM contract_events WHERE op = 'open'
  ) GROUP BY holder
),
held AS (
  SELECT DISTINCT h.holder_id, a.contract_id
  FROM contract_events a JOIN holders h ON h.holder = a.holder WHERE a.op = 'add'
)
SELECT c.seq, c.holder, c.contract_id, EXISTS (SELECT 1 FROM held WHERE held.holder_id = h.holder_id AND held.contract_id = c.contract_id) AS held
FROM contract_events c JOIN holders h ON h.holder = c.holder
WHERE c.op = 'cancel'
