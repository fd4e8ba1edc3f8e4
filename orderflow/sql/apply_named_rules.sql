WITH stock AS (
  SELECT name, arg_min(stock, pos) AS stock FROM product_catalog GROUP BY name
),
wallet AS (
  SELECT name, arg_min(balance, pos) AS balance FROM wallet_balances GROUP BY name
),
judged AS (
  SELECT o.*, coalesce(s.stock >= o.quantity, false) AS inv, coalesce(w.balance, 10000) >= o.product_price AS cred
  FROM accepted_orders o
  LEFT JOIN stock s ON s.name = o.product_name
  LEFT JOIN wallet w ON w.name = o.user_name
  WHERE o.state = 'CREATED'
)
SELECT partition, "offset", 0 AS stage, key, ts, 'FraudService' AS analysed_from, order_id, NOT is_fraud AS pass FROM judged
UNION ALL
SELECT partition, "offset", 1, key, ts, 'InventoryService', order_id, inv FROM judged
UNION ALL
SELECT partition, "offset", 2, key, ts, 'FinancialService', order_id, cred FROM judged
UNION ALL
SELECT partition, "offset", 3, key, ts, 'ContractsService', order_id, cred FROM judged
