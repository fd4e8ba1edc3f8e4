WITH wallet AS (
  SELECT name, arg_min(balance, pos) AS balance FROM wallet_balances GROUP BY name
)
SELECT o.partition, o."offset", o.key, o.ts, 'FinancialService' AS analysed_from, o.order_id,
  coalesce(w.balance, 10000) AS balance,
  coalesce(w.balance, 10000) >= o.product_price AS pass
FROM accepted_orders o LEFT JOIN wallet w ON w.name = o.user_name
WHERE o.state = 'CREATED'
