WITH stock AS (
  SELECT name, arg_min(stock, pos) AS stock FROM product_catalog GROUP BY name
)
SELECT o.partition, o."offset", o.key, o.ts, 'InventoryService' AS analysed_from, o.order_id,
  coalesce(s.stock >= o.quantity, false) AS pass
FROM accepted_orders o LEFT JOIN stock s ON s.name = o.product_name
WHERE o.state = 'CREATED'
