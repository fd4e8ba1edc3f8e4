WITH r AS (
  SELECT * FROM product_commands WHERE op = 'restock' AND quantity IS NOT NULL AND name IN (SELECT name FROM product_catalog)
),
delta AS (SELECT name, sum(quantity) AS q FROM r GROUP BY name),
firsts AS (SELECT name, min(pos) AS pos FROM product_catalog GROUP BY name)
SELECT c.pos, c.id, c.name, c.price, (c.stock + CASE WHEN f.pos IS NOT NULL THEN coalesce(d.q, 0) ELSE 0 END)::BIGINT AS stock
FROM product_catalog c LEFT JOIN firsts f ON f.name = c.name AND f.pos = c.pos LEFT JOIN delta d ON d.name = c.name
