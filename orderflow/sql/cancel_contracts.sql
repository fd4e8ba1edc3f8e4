WITH holders AS (
  SELECT holder, min(holder_id) AS holder_id FROM (
    SELECT holder, row_number() OVER (ORDER BY seq) - 1 AS holder_id FROM contract_events WHERE op = 'open'
  ) GROUP BY holder
),
adds AS (
  SELECT h.holder_id, a.seq AS add_seq, a.contract_id, a.order_id, coalesce(len(a.products), 0)::INTEGER AS products,
    row_number() OVER (PARTITION BY h.holder_id, a.contract_id ORDER BY a.seq) AS rk
  FROM contract_events a JOIN holders h ON h.holder = a.holder WHERE a.op = 'add'
),
cancels AS (
  SELECT h.holder_id, c.contract_id, count(*) AS k
  FROM contract_events c JOIN holders h ON h.holder = c.holder WHERE c.op = 'cancel'
  GROUP BY h.holder_id, c.contract_id
)
SELECT a.holder_id, a.add_seq, a.contract_id, a.order_id, a.products
FROM adds a LEFT JOIN cancels c ON c.holder_id = a.holder_id AND c.contract_id IS NOT DISTINCT FROM a.contract_id
WHERE c.k IS NULL OR a.rk > c.k
