WITH RECURSIVE stock AS (
  SELECT name, arg_min(stock, pos) AS stock FROM product_catalog GROUP BY name
),
v AS (
  SELECT o.partition, o."offset", o.product_name, o.quantity, s.stock,
    row_number() OVER (PARTITION BY o.product_name ORDER BY o.ts, o.partition, o."offset") AS rn
  FROM accepted_orders o LEFT JOIN stock s ON s.name = o.product_name
  WHERE o.state = 'VALIDATED'
),
r AS (
  SELECT partition, "offset", product_name, quantity, rn,
    stock IS NOT NULL AND (quantity <= 0 OR stock >= quantity) AS accepted,
    CASE WHEN stock IS NULL THEN NULL WHEN quantity <= 0 OR stock >= quantity THEN stock - quantity ELSE stock END AS remaining
  FROM v WHERE rn = 1
  UNION ALL
  SELECT v.partition, v."offset", v.product_name, v.quantity, v.rn,
    r.remaining IS NOT NULL AND (v.quantity <= 0 OR r.remaining >= v.quantity),
    CASE WHEN r.remaining IS NULL THEN NULL WHEN v.quantity <= 0 OR r.remaining >= v.quantity THEN r.remaining - v.quantity ELSE r.remaining END
  FROM r JOIN v ON v.product_name = r.product_name AND v.rn = r.rn + 1
)
SELECT partition, "offset", product_name, quantity, accepted, remaining FROM r
