WITH quorums AS (
SELECT * FROM (
  WITH v AS (
    SELECT * FROM accepted_verdicts WHERE key IS NOT NULL
  ),
  marked AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 300000000 THEN 1 ELSE 0 END AS starts
    FROM v WINDOW w AS (PARTITION BY key ORDER BY ts, partition, "offset")
  ),
  numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY ts, partition, "offset" ROWS UNBOUNDED PRECEDING) AS session_no FROM marked
  ),
  passes AS (
    SELECT *, row_number() OVER (PARTITION BY key, session_no ORDER BY ts, partition, "offset") AS pass_no
    FROM numbered WHERE pass
  )
  SELECT p.key, (SELECT min(n.ts) FROM numbered n WHERE n.key = p.key AND n.session_no = p.session_no) AS session_start, p.ts AS quorum_ts
  FROM passes p WHERE p.pass_no = 3
)),
validated AS (
  SELECT o.key, q.session_start, o.partition, o."offset", o.user_name, greatest(o.ts, q.quorum_ts) AS ts,
    TRY_CAST(o.product_price::HUGEINT * o.quantity AS BIGINT) AS amount
  FROM accepted_orders o JOIN quorums q ON q.key = o.key
  WHERE o.state = 'CREATED' AND abs(epoch_us(o.ts) - epoch_us(q.quorum_ts)) <= 300000000
),
wallet AS (
  SELECT name, arg_min(balance, pos) AS balance FROM wallet_balances GROUP BY name
)
SELECT v.key, v.session_start, v.partition, v."offset", 'FINISHED' AS state, v.amount, v.amount IS NOT NULL AS applied,
  CASE WHEN v.amount IS NOT NULL THEN TRY_CAST(coalesce(w.balance, 10000) - sum(coalesce(v.amount, 0)::HUGEINT) OVER (PARTITION BY v.user_name ORDER BY v.ts, v.partition, v."offset", v.session_start ROWS UNBOUNDED PRECEDING) AS BIGINT) END AS balance_after
FROM validated v LEFT JOIN wallet w ON w.name = v.user_name
