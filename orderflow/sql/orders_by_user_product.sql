WITH cur AS (
  SELECT key, arg_max(order_id, (partition, "offset")) AS order_id, arg_max(state, (partition, "offset")) AS state,
    arg_max(user_name, (partition, "offset")) AS user_name, arg_max(product_id, (partition, "offset")) AS product_id
  FROM accepted_orders GROUP BY key
),
req AS (
  SELECT request_id,
    url_decode(replace(regexp_extract(path, '^/u/([^/]*)/order/product/([^/]*)$', 1), '+', '%2B')) AS user_name,
    CASE WHEN regexp_matches(regexp_extract(path, '^/u/([^/]*)/order/product/([^/]*)$', 2), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_extract(path, '^/u/([^/]*)/order/product/([^/]*)$', 2) AS BIGINT) END AS product_id
  FROM api_requests WHERE regexp_matches(path, '^/u/([^/]*)/order/product/([^/]*)$')
)
SELECT r.request_id, c.key, c.order_id, c.state FROM req r JOIN cur c ON c.user_name = r.user_name AND c.product_id = r.product_id
