WITH records AS (
  SELECT DISTINCT ON (partition, "offset") * FROM order_log
),
checked AS (
  SELECT partition, "offset", key AS record_key, "timestamp" AS ts, value,
    CASE
      WHEN value IS NULL THEN 'null value'
      WHEN NOT json_valid(value) THEN 'not valid JSON'
      WHEN json_type(value) <> 'OBJECT' THEN 'not an object'
      WHEN json_type(value, '$.id') IS NOT NULL AND (json_type(value, '$.id') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) IS NULL) THEN 'id'
      WHEN json_type(value, '$.user') IS NOT NULL AND json_type(value, '$.user') <> 'OBJECT' THEN 'user'
      WHEN json_type(value, '$.user.id') IS NOT NULL AND (json_type(value, '$.user.id') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(value, '$.user.id') AS BIGINT) IS NULL) THEN 'user.id'
      WHEN json_type(value, '$.user.name') IS NOT NULL AND json_type(value, '$.user.name') <> 'VARCHAR' THEN 'user.name'
      WHEN json_type(value, '$.user.age') IS NOT NULL AND (json_type(value, '$.user.age') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(value, '$.user.age') AS INTEGER) IS NULL) THEN 'user.age'
      WHEN json_type(value, '$.user.paymentMethods') IS NOT NULL AND json_type(value, '$.user.paymentMethods') <> 'ARRAY' THEN 'user.paymentMethods'
      WHEN coalesce(list_bool_or(list_transform(json_extract(value, '$.user.paymentMethods[*]'), lambda x:
             json_type(x) <> 'OBJECT'
             OR (json_type(x, '$.id') IS NOT NULL AND (json_type(x, '$.id') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(x, '$.id') AS BIGINT) IS NULL))
             OR (json_type(x, '$.name') IS NOT NULL AND json_type(x, '$.name') <> 'VARCHAR'))), false) THEN 'user.paymentMethods[]'
      WHEN json_type(value, '$.product') IS NOT NULL AND json_type(value, '$.product') <> 'OBJECT' THEN 'product'
      WHEN json_type(value, '$.product.id') IS NOT NULL AND (json_type(value, '$.product.id') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(value, '$.product.id') AS BIGINT) IS NULL) THEN 'product.id'
      WHEN json_type(value, '$.product.name') IS NOT NULL AND json_type(value, '$.product.name') <> 'VARCHAR' THEN 'product.name'
      WHEN json_type(value, '$.product.price') IS NOT NULL AND (json_type(value, '$.product.price') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(value, '$.product.price') AS INTEGER) IS NULL) THEN 'product.price'
      WHEN json_type(value, '$.quantity') IS NOT NULL AND (json_type(value, '$.quantity') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(value, '$.quantity') AS BIGINT) IS NULL) THEN 'quantity'
      WHEN json_type(value, '$.state') IS NOT NULL AND json_type(value, '$.state') <> 'VARCHAR' THEN 'state'
      WHEN json_type(value, '$.analysis') IS NOT NULL AND json_type(value, '$.analysis') <> 'ARRAY' THEN 'analysis'
      WHEN coalesce(list_bool_or(list_transform(json_extract(value, '$.analysis[*]'), lambda x:
             json_type(x) <> 'OBJECT'
             OR (json_type(x, '$.id') IS NOT NULL AND (json_type(x, '$.id') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(x, '$.id') AS BIGINT) IS NULL))
             OR coalesce(json_type(x, '$.analysedFrom'), 'NULL') <> 'VARCHAR'
             OR coalesce(json_type(x, '$.orderId'), 'NULL') NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(x, '$.orderId') AS BIGINT) IS NULL
             OR (json_type(x, '$.pass') IS NOT NULL AND json_type(x, '$.pass') <> 'BOOLEAN'))), false) THEN 'analysis[]'
      WHEN json_type(value, '$.isFraud') IS NOT NULL AND json_type(value, '$.isFraud') <> 'BOOLEAN' THEN 'isFraud'
    END AS reject_reason
  FROM records
),
decoded AS (
  SELECT partition, "offset", record_key, ts, reject_reason,
    CASE WHEN reject_reason IS NULL THEN coalesce(TRY_CAST(json_extract_string(value, '$.id') AS BIGINT), 1) END AS order_id,
    CASE WHEN reject_reason IS NULL THEN coalesce(TRY_CAST(json_extract_string(value, '$.user.id') AS BIGINT), 1) END AS user_id,
    CASE WHEN reject_reason IS NULL THEN coalesce(json_extract_string(value, '$.user.name'), 'Marcos') END AS user_name,
    CASE WHEN reject_reason IS NULL THEN coalesce(TRY_CAST(json_extract_string(value, '$.user.age') AS INTEGER), 34) END AS user_age,
    CASE WHEN reject_reason IS NULL THEN
      CASE WHEN json_type(value, '$.user.paymentMethods') IS NULL THEN [{'id': 1::BIGINT, 'name': 'cartao'}]
           ELSE list_transform(json_extract(value, '$.user.paymentMethods[*]'), lambda x: {'id': coalesce(TRY_CAST(json_extract_string(x, '$.id') AS BIGINT), 1), 'name': coalesce(json_extract_string(x, '$.name'), 'cartao')})
      END END AS payment_methods,
    CASE WHEN reject_reason IS NULL THEN coalesce(TRY_CAST(json_extract_string(value, '$.product.id') AS BIGINT), 1) END AS product_id,
    CASE WHEN reject_reason IS NULL THEN coalesce(json_extract_string(value, '$.product.name'), 'vacas leiteiras') END AS product_name,
    CASE WHEN reject_reason IS NULL THEN coalesce(TRY_CAST(json_extract_string(value, '$.product.price') AS INTEGER), 22) END AS product_price,
    CASE WHEN reject_reason IS NULL THEN coalesce(TRY_CAST(json_extract_string(value, '$.quantity') AS BIGINT), 1) END AS quantity,
    CASE WHEN reject_reason IS NULL THEN coalesce(json_extract_string(value, '$.state'), 'CREATED') END AS state,
    CASE WHEN reject_reason IS NULL THEN
      coalesce(list_transform(json_extract(value, '$.analysis[*]'), lambda x: {'id': coalesce(TRY_CAST(json_extract_string(x, '$.id') AS BIGINT), 1), 'analysedFrom': json_extract_string(x, '$.analysedFrom'), 'orderId': TRY_CAST(json_extract_string(x, '$.orderId') AS BIGINT), 'pass': coalesce(TRY_CAST(json_extract_string(x, '$.pass') AS BOOLEAN), false)}), [])
    END AS analysis,
    CASE WHEN reject_reason IS NULL THEN coalesce(TRY_CAST(json_extract_string(value, '$.isFraud') AS BOOLEAN), false) END AS is_fraud
  FROM checked
)
SELECT partition, "offset",
  coalesce(record_key, CASE WHEN reject_reason IS NULL THEN order_id::VARCHAR || '_' || user_name || '_' || product_name || '_' || CASE WHEN is_fraud THEN 'true' ELSE 'false' END END) AS key,
  ts, order_id, user_id, user_name, user_age, payment_methods, product_id, product_name, product_price, quantity, state, analysis, is_fraud,
  record_key
FROM decoded WHERE reject_reason IS NULL
