SELECT key, arg_max(partition, (partition, "offset")) AS partition, arg_max("offset", (partition, "offset")) AS "offset",
  arg_max(state, (partition, "offset")) AS state
FROM accepted_orders GROUP BY key
