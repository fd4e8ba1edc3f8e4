WITH by_id AS (
  SELECT order_id, arg_max(key, (partition, "offset")) AS key, arg_max(state, (partition, "offset")) AS state
  FROM accepted_orders GROUP BY order_id
),
req AS (
  SELECT request_id, regexp_extract(path, '^/order/([^/]+)$', 1) AS seg FROM api_requests WHERE regexp_matches(path, '^/order/([^/]+)$')
)
SELECT r.request_id, b.order_id, b.key, b.state
FROM req r JOIN by_id b ON b.order_id = CASE WHEN regexp_matches(r.seg, '^[+-]?[0-9]+$') THEN TRY_CAST(r.seg AS BIGINT) END
