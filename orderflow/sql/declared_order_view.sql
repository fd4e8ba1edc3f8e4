WITH records AS (SELECT DISTINCT ON (partition, "offset") * FROM order_log),
j AS (SELECT partition, "offset", CASE WHEN json_valid(value) THEN value END AS v FROM records)
SELECT partition, "offset",
  CASE WHEN json_type(v, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(v, '$.user') = 'OBJECT' THEN {
    'id': CASE WHEN json_type(v, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.user.id') AS BIGINT) END,
    'name': CASE WHEN json_type(v, '$.user.name') = 'VARCHAR' THEN json_extract_string(v, '$.user.name') END,
    'age': CASE WHEN json_type(v, '$.user.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.user.age') AS INTEGER) END} END AS "user",
  CASE WHEN json_type(v, '$.product') = 'OBJECT' THEN {
    'id': CASE WHEN json_type(v, '$.product.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.product.id') AS BIGINT) END,
    'name': CASE WHEN json_type(v, '$.product.name') = 'VARCHAR' THEN json_extract_string(v, '$.product.name') END,
    'price': CASE WHEN json_type(v, '$.product.price') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.product.price') AS INTEGER) END} END AS product,
  CASE WHEN json_type(v, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.quantity') AS BIGINT) END AS quantity,
  CASE WHEN json_type(v, '$.state') = 'VARCHAR' THEN json_extract_string(v, '$.state') END AS state
FROM j
