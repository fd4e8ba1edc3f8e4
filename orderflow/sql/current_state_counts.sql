WITH cur AS (
  SELECT key, arg_max(state, (partition, "offset")) AS state, arg_max(user_name, (partition, "offset")) AS user_name
  FROM accepted_orders GROUP BY key
)
SELECT state, count(*) AS keys, count(DISTINCT user_name) AS users FROM cur GROUP BY state
