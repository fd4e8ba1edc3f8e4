WITH by_id AS (
  SELECT order_id, arg_max(key, (partition, "offset")) AS key, arg_max(state, (partition, "offset")) AS state
  FROM accepted_orders GROUP BY order_id
),
segs AS (
  SELECT request_id, unnest(generate_series(0, len(parts) - 1)) AS position, unnest(parts) AS id_text
  FROM (SELECT request_id, string_split(substr(path, 14), '-') AS parts FROM api_requests WHERE starts_with(path, '/order/multi/'))
),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(id_text, '^[+-]?[0-9]+$') THEN TRY_CAST(id_text AS BIGINT) END AS order_id FROM segs
)
SELECT p.request_id, p.position::INTEGER AS position, p.id_text, p.order_id, b.order_id IS NOT NULL AS found, b.key, b.state
FROM parsed p LEFT JOIN by_id b ON b.order_id = p.order_id
