WITH ranked AS (
  SELECT *, CASE WHEN state = 'CREATED' THEN 0 WHEN state = 'VALIDATED' THEN 1 WHEN state = 'FINISHED' THEN 2
                 WHEN upper(state) LIKE 'FAILED%' THEN 2 ELSE -1 END AS rank
  FROM accepted_orders
)
SELECT key, arg_max(partition, (rank, partition, "offset")) AS partition, arg_max("offset", (rank, partition, "offset")) AS "offset",
  arg_max(state, (rank, partition, "offset")) AS state, max(rank) AS rank
FROM ranked GROUP BY key
