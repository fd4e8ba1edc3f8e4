WITH records AS (SELECT DISTINCT ON (partition, "offset") * FROM verdict_log),
j AS (SELECT partition, "offset", CASE WHEN json_valid(value) THEN value END AS v FROM records)
SELECT partition, "offset",
  CASE WHEN json_type(v, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(v, '$.analysedFrom') = 'VARCHAR' THEN json_extract_string(v, '$.analysedFrom') END AS analysedfrom,
  CASE WHEN json_type(v, '$.orderId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.orderId') AS BIGINT) END AS orderid,
  CASE WHEN json_type(v, '$.pass') = 'BOOLEAN' THEN json_extract_string(v, '$.pass')::BOOLEAN END AS pass
FROM j
