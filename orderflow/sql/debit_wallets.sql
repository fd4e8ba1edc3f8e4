WITH wallet AS (
  SELECT name, arg_min(balance, pos) AS balance FROM wallet_balances GROUP BY name
),
rows AS (
  SELECT o.partition, o."offset", o.ts, o.user_name, TRY_CAST(o.product_price::HUGEINT * o.quantity AS BIGINT) AS amount,
    coalesce(w.balance, 10000) AS opening
  FROM accepted_orders o LEFT JOIN wallet w ON w.name = o.user_name
  WHERE o.state = 'VALIDATED'
)
SELECT partition, "offset", user_name, amount, amount IS NOT NULL AS applied,
  CASE WHEN amount IS NOT NULL THEN TRY_CAST(opening - sum(coalesce(amount, 0)::HUGEINT) OVER (PARTITION BY user_name ORDER BY ts, partition, "offset" ROWS UNBOUNDED PRECEDING) AS BIGINT) END AS balance_after
FROM rows
