WITH records AS (SELECT DISTINCT ON (partition, "offset") * FROM order_log)
SELECT arg_min(partition, (partition, "offset")) AS partition, arg_min("offset", (partition, "offset")) AS "offset",
  key, "timestamp" AS ts, count(*) AS copies
FROM records GROUP BY key, value, "timestamp"
