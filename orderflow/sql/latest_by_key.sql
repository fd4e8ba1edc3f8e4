SELECT key, arg_max(partition, (partition, "offset")) AS partition,
  arg_max("offset", (partition, "offset")) AS "offset", arg_max(ts, (partition, "offset")) AS ts,
  arg_max(order_id, (partition, "offset")) AS order_id, arg_max(user_name, (partition, "offset")) AS user_name,
  arg_max(product_name, (partition, "offset")) AS product_name, arg_max(quantity, (partition, "offset")) AS quantity,
  arg_max(state, (partition, "offset")) AS state
FROM accepted_orders GROUP BY key
