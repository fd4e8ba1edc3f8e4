WITH cur AS (
  SELECT key, arg_max(order_id, (partition, "offset")) AS order_id, arg_max(state, (partition, "offset")) AS state,
    arg_max(partition, (partition, "offset")) AS partition, arg_max("offset", (partition, "offset")) AS "offset"
  FROM accepted_orders GROUP BY key
)
SELECT key, order_id, state, partition, "offset" FROM cur WHERE state = 'FINISHED' OR upper(state) LIKE 'FAILED%'
