SELECT DISTINCT
  arg_max(order_id, (partition, "offset")) AS order_id, arg_max(user_id, (partition, "offset")) AS user_id,
  arg_max(user_name, (partition, "offset")) AS user_name, arg_max(product_id, (partition, "offset")) AS product_id,
  arg_max(product_name, (partition, "offset")) AS product_name, arg_max(product_price, (partition, "offset")) AS product_price,
  arg_max(quantity, (partition, "offset")) AS quantity, arg_max(state, (partition, "offset")) AS state,
  arg_max(is_fraud, (partition, "offset")) AS is_fraud
FROM accepted_orders GROUP BY key
