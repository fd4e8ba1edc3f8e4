SELECT partition, "offset",
  order_id::VARCHAR || '_' || user_name || '_' || product_name || '_' || CASE WHEN is_fraud THEN 'true' ELSE 'false' END AS order_key,
  record_key,
  coalesce(record_key = (order_id::VARCHAR || '_' || user_name || '_' || product_name || '_' || CASE WHEN is_fraud THEN 'true' ELSE 'false' END), false) AS matches
FROM accepted_orders
