WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY pos) AS rk FROM product_catalog
),
k AS (SELECT name, count(*) AS n FROM product_commands WHERE op = 'remove' GROUP BY name)
SELECT r.pos, r.id, r.name, r.price, r.stock FROM ranked r LEFT JOIN k ON k.name = r.name
WHERE k.n IS NULL OR r.rk > k.n
