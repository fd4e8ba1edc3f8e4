WITH holders AS (
  SELECT holder, min(holder_id) AS holder_id FROM (
    SELECT holder, row_number() OVER (ORDER BY seq) - 1 AS holder_id FROM contract_events WHERE op = 'open'
  ) GROUP BY holder
)
SELECT h.holder_id, a.seq AS add_seq, a.contract_id, a.order_id, coalesce(len(a.products), 0)::INTEGER AS products
FROM contract_events a JOIN holders h ON h.holder = a.holder
WHERE a.op = 'add'
