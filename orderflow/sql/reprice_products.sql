WITH r AS (
  SELECT * FROM product_commands WHERE op = 'reprice' AND price IS NOT NULL AND name IN (SELECT name FROM product_catalog)
),
last AS (SELECT name, arg_max(price, seq) AS price FROM r GROUP BY name),
firsts AS (SELECT name, min(pos) AS pos FROM product_catalog GROUP BY name)
SELECT c.pos, c.id, c.name, CASE WHEN f.pos IS NOT NULL AND l.price IS NOT NULL THEN l.price ELSE c.price END AS price, c.stock
FROM product_catalog c LEFT JOIN firsts f ON f.name = c.name AND f.pos = c.pos LEFT JOIN last l ON l.name = c.name
