WITH records AS (
  SELECT DISTINCT 'order_log' AS log, partition, "offset", "timestamp" AS ts FROM order_log
  UNION ALL
  SELECT DISTINCT 'verdict_log', partition, "offset", "timestamp" FROM verdict_log
),
prior AS (
  SELECT *, max(ts) OVER (PARTITION BY log, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM records
)
SELECT log, partition, "offset", ts, prior_max_ts, ((epoch_us(prior_max_ts) - epoch_us(ts)) // 1000000)::BIGINT AS lag_seconds
FROM prior WHERE epoch_us(prior_max_ts) - epoch_us(ts) > 86400000000
