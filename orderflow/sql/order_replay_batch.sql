WITH stock AS (
  SELECT name, arg_min(stock, pos) AS stock FROM product_catalog GROUP BY name
),
wallet AS (
  SELECT name, arg_min(balance, pos) AS balance FROM wallet_balances GROUP BY name
),
judged AS (
  SELECT o.*, coalesce(s.stock >= o.quantity, false) AS inv, coalesce(w.balance, 10000) >= o.product_price AS cred
  FROM accepted_orders o LEFT JOIN stock s ON s.name = o.product_name LEFT JOIN wallet w ON w.name = o.user_name
  WHERE o.state = 'CREATED'
),
v AS (
  SELECT partition, "offset", 0 AS stage, key, ts, NOT is_fraud AS pass FROM judged
  UNION ALL SELECT partition, "offset", 1, key, ts, inv FROM judged
  UNION ALL SELECT partition, "offset", 2, key, ts, cred FROM judged
),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 300000000 THEN 1 ELSE 0 END AS starts
  FROM v WINDOW w AS (PARTITION BY key ORDER BY ts, partition, "offset", stage)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY ts, partition, "offset", stage ROWS UNBOUNDED PRECEDING) AS session_no FROM marked
),
passes AS (
  SELECT *, row_number() OVER (PARTITION BY key, session_no ORDER BY ts, partition, "offset", stage) AS pass_no FROM numbered WHERE pass
),
quorums AS (SELECT key, ts AS quorum_ts FROM passes WHERE pass_no = 3),
validated AS (
  SELECT o.key, o.partition, o."offset", o.order_id
  FROM accepted_orders o JOIN quorums q ON q.key = o.key
  WHERE o.state = 'CREATED' AND abs(epoch_us(o.ts) - epoch_us(q.quorum_ts)) <= 300000000
),
log AS (
  SELECT key, partition, "offset", 0 AS stage, order_id, state FROM accepted_orders
  UNION ALL SELECT key, partition, "offset", 1, order_id, 'VALIDATED' FROM validated
  UNION ALL SELECT key, partition, "offset", 2, order_id, 'FINISHED' FROM validated
  UNION ALL SELECT key, partition, "offset", 2, order_id, 'FINISHED' FROM accepted_orders WHERE state = 'VALIDATED'
)
SELECT key, arg_max(partition, (partition, "offset", stage)) AS partition, arg_max("offset", (partition, "offset", stage)) AS "offset",
  arg_max(stage, (partition, "offset", stage)) AS stage,
  arg_max(order_id, (partition, "offset", stage)) AS order_id, arg_max(state, (partition, "offset", stage)) AS state
FROM log GROUP BY key
