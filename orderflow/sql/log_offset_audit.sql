SELECT 'order_log' AS log, partition, count(*) AS rows, count(DISTINCT "offset") AS records, min("offset") AS min_offset,
  max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
  count(*) - count(DISTINCT "offset") AS repeated_rows
FROM order_log GROUP BY partition
UNION ALL
SELECT 'verdict_log', partition, count(*), count(DISTINCT "offset"), min("offset"), max("offset"),
  max("offset") - min("offset") + 1 - count(DISTINCT "offset"), count(*) - count(DISTINCT "offset")
FROM verdict_log GROUP BY partition
