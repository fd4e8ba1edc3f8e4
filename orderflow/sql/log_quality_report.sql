WITH records AS (
  SELECT 'order_log' AS log, partition, "offset", key FROM (SELECT DISTINCT ON (partition, "offset") * FROM order_log)
  UNION ALL
  SELECT 'verdict_log', partition, "offset", key FROM (SELECT DISTINCT ON (partition, "offset") * FROM verdict_log)
),
ok_orders AS (SELECT partition, "offset", state FROM accepted_orders),
ok_verdicts AS (SELECT partition, "offset" FROM accepted_verdicts),
late AS (
  SELECT log, count(*) AS late FROM (
    SELECT log, epoch_us(max(ts) OVER (PARTITION BY log, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(ts) AS lag_us
    FROM (
      SELECT DISTINCT 'order_log' AS log, partition, "offset", "timestamp" AS ts FROM order_log
      UNION ALL
      SELECT DISTINCT 'verdict_log', partition, "offset", "timestamp" FROM verdict_log
    )
  ) WHERE lag_us > 86400000000 GROUP BY log
)
SELECT r.log, count(*) AS records,
  count(*) FILTER (WHERE coalesce(o."offset", v."offset") IS NOT NULL) AS accepted,
  count(*) FILTER (WHERE coalesce(o."offset", v."offset") IS NULL) AS rejected,
  count(*) FILTER (WHERE r.key IS NULL) AS null_keys,
  coalesce(any_value(l.late), 0) AS late,
  CASE WHEN r.log = 'order_log' THEN count(*) FILTER (WHERE o."offset" IS NOT NULL AND o.state <> 'CREATED') END AS non_created
FROM records r
LEFT JOIN ok_orders o ON r.log = 'order_log' AND o.partition = r.partition AND o."offset" = r."offset"
LEFT JOIN ok_verdicts v ON r.log = 'verdict_log' AND v.partition = r.partition AND v."offset" = r."offset"
LEFT JOIN late l ON l.log = r.log
GROUP BY r.log
