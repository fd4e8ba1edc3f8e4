SELECT order_id, arg_max(key, (partition, "offset")) AS key, arg_max(partition, (partition, "offset")) AS partition,
  arg_max("offset", (partition, "offset")) AS "offset", arg_max(ts, (partition, "offset")) AS ts,
  arg_max(state, (partition, "offset")) AS state
FROM accepted_orders GROUP BY order_id
