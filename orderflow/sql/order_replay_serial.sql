WITH RECURSIVE stock AS (
  SELECT name, arg_min(stock, pos) AS stock FROM product_catalog GROUP BY name
),
wallet AS (
  SELECT name, arg_min(balance, pos) AS balance FROM wallet_balances GROUP BY name
),
v AS (
  SELECT o.partition, o."offset", o.key, o.user_name, o.product_price::HUGEINT AS price,
    TRY_CAST(o.product_price::HUGEINT * o.quantity AS BIGINT) AS total,
    NOT o.is_fraud AND coalesce(s.stock >= o.quantity, false) AS ok,
    coalesce(w.balance, 10000) AS opening,
    row_number() OVER (PARTITION BY o.user_name ORDER BY o.ts, o.partition, o."offset") AS rn
  FROM accepted_orders o LEFT JOIN stock s ON s.name = o.product_name LEFT JOIN wallet w ON w.name = o.user_name
  WHERE o.state = 'CREATED'
),
r AS (
  SELECT partition, "offset", key, user_name, rn, opening >= price AS credit_pass,
    ok AND opening >= price AND total IS NOT NULL AS finished,
    CASE WHEN ok AND opening >= price AND total IS NOT NULL THEN opening - total ELSE opening END::HUGEINT AS balance_after
  FROM v WHERE rn = 1
  UNION ALL
  SELECT v.partition, v."offset", v.key, v.user_name, v.rn, r.balance_after >= v.price,
    v.ok AND r.balance_after >= v.price AND v.total IS NOT NULL,
    CASE WHEN v.ok AND r.balance_after >= v.price AND v.total IS NOT NULL THEN r.balance_after - v.total ELSE r.balance_after END
  FROM r JOIN v ON v.user_name = r.user_name AND v.rn = r.rn + 1
)
SELECT partition, "offset", key, user_name, credit_pass, finished, balance_after::BIGINT AS balance_after FROM r
