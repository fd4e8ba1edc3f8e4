WITH f AS (
  SELECT v.partition AS v_partition, v."offset" AS v_offset, v.ts AS v_ts, o.partition, o."offset", o.key, o.order_id,
    'FAILED: ' || v.analysed_from AS state, greatest(o.ts, v.ts) AS ts
  FROM accepted_orders o JOIN accepted_verdicts v ON v.key = o.key
  WHERE o.state = 'CREATED' AND NOT v.pass AND abs(epoch_us(o.ts) - epoch_us(v.ts)) <= 15000000
)
SELECT key, arg_min(v_partition, (v_ts, v_partition, v_offset, partition, "offset")) AS v_partition,
  arg_min(v_offset, (v_ts, v_partition, v_offset, partition, "offset")) AS v_offset,
  arg_min(partition, (v_ts, v_partition, v_offset, partition, "offset")) AS partition,
  arg_min("offset", (v_ts, v_partition, v_offset, partition, "offset")) AS "offset",
  arg_min(order_id, (v_ts, v_partition, v_offset, partition, "offset")) AS order_id,
  arg_min(state, (v_ts, v_partition, v_offset, partition, "offset")) AS state,
  arg_min(ts, (v_ts, v_partition, v_offset, partition, "offset")) AS ts
FROM f GROUP BY key
