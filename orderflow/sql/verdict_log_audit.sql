WITH stock AS (
  SELECT name, arg_min(stock, pos) AS stock FROM product_catalog GROUP BY name
),
wallet AS (
  SELECT name, arg_min(balance, pos) AS balance FROM wallet_balances GROUP BY name
),
created AS (
  SELECT o.key, NOT o.is_fraud AS fraud, coalesce(s.stock >= o.quantity, false) AS inv,
    coalesce(w.balance, 10000) >= o.product_price AS cred
  FROM accepted_orders o
  LEFT JOIN stock s ON s.name = o.product_name
  LEFT JOIN wallet w ON w.name = o.user_name
  WHERE o.state = 'CREATED'
),
expected AS (
  SELECT key, 'FraudService' AS rule, fraud AS pass FROM created
  UNION ALL SELECT key, 'InventoryService', inv FROM created
  UNION ALL SELECT key, 'FinancialService', cred FROM created
),
e AS (
  SELECT key, rule, count(*) AS n, count(*) FILTER (pass) AS passes FROM expected GROUP BY key, rule
),
l AS (
  SELECT key, analysed_from AS rule, count(*) AS n, count(*) FILTER (pass) AS passes
  FROM accepted_verdicts WHERE key IS NOT NULL GROUP BY key, analysed_from
)
SELECT coalesce(e.key, l.key) AS key, coalesce(e.rule, l.rule) AS analysed_from,
  coalesce(e.n, 0) AS expected, coalesce(e.passes, 0) AS expected_passes,
  coalesce(l.n, 0) AS logged, coalesce(l.passes, 0) AS logged_passes,
  CASE
    WHEN l.n IS NULL THEN 'MISSING'
    WHEN e.n IS NULL THEN 'UNEXPECTED'
    WHEN l.passes > 0 AND e.passes = 0 OR l.passes < l.n AND e.passes = e.n THEN 'CONTRADICTS'
    ELSE 'AGREES'
  END AS finding
FROM e FULL JOIN l ON e.key = l.key AND e.rule = l.rule
