WITH adds AS (
  SELECT * FROM product_commands WHERE op = 'add' AND price IS NOT NULL AND quantity IS NOT NULL
),
base AS (SELECT coalesce(max(id), -1) AS mid, coalesce(max(pos), -1) AS mpos FROM product_catalog)
SELECT pos, id, name, price, stock FROM product_catalog
UNION ALL
SELECT base.mpos + row_number() OVER (ORDER BY seq), base.mid + row_number() OVER (ORDER BY seq), name, price, quantity
FROM adds, base
