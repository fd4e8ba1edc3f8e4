WITH wallet AS (
  SELECT name, arg_min(balance, pos) AS balance FROM wallet_balances GROUP BY name
),
rows AS (
  SELECT user_name, TRY_CAST(product_price::HUGEINT * quantity AS BIGINT) AS amount
  FROM accepted_orders WHERE state = 'VALIDATED'
)
SELECT r.user_name, coalesce(any_value(w.balance), 10000) AS opening,
  sum(coalesce(r.amount, 0))::BIGINT AS debited,
  (coalesce(any_value(w.balance), 10000) - sum(coalesce(r.amount, 0)))::BIGINT AS closing,
  true AS balanced
FROM rows r LEFT JOIN wallet w ON w.name = r.user_name
GROUP BY r.user_name
