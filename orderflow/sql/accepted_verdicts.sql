WITH records AS (
  SELECT DISTINCT ON (partition, "offset") * FROM verdict_log
),
checked AS (
  SELECT partition, "offset", key, "timestamp" AS ts, value,
    CASE
      WHEN value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'unreadable'
      WHEN json_type(value, '$.id') IS NOT NULL AND (json_type(value, '$.id') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) IS NULL) THEN 'id'
      WHEN coalesce(json_type(value, '$.analysedFrom'), 'NULL') <> 'VARCHAR' THEN 'analysedFrom'
      WHEN coalesce(json_type(value, '$.orderId'), 'NULL') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(value, '$.orderId') AS BIGINT) IS NULL THEN 'orderId'
      WHEN json_type(value, '$.pass') IS NOT NULL AND json_type(value, '$.pass') <> 'BOOLEAN' THEN 'pass'
    END AS reject_reason
  FROM records
)
SELECT partition, "offset", key, ts,
  CASE WHEN reject_reason IS NULL THEN coalesce(TRY_CAST(json_extract_string(value, '$.id') AS BIGINT), 1) END AS verdict_id,
  CASE WHEN reject_reason IS NULL THEN json_extract_string(value, '$.analysedFrom') END AS analysed_from,
  CASE WHEN reject_reason IS NULL THEN TRY_CAST(json_extract_string(value, '$.orderId') AS BIGINT) END AS order_id,
  CASE WHEN reject_reason IS NULL THEN coalesce(TRY_CAST(json_extract_string(value, '$.pass') AS BOOLEAN), false) END AS pass,
  reject_reason
FROM checked WHERE reject_reason IS NULL
