SELECT v.partition AS v_partition, v."offset" AS v_offset, o.partition, o."offset", o.key, o.order_id,
  list_distinct(list_concat(o.analysis, [{'id': v.verdict_id, 'analysedFrom': v.analysed_from, 'orderId': v.order_id, 'pass': v.pass}])) AS analysis,
  greatest(o.ts, v.ts) AS ts
FROM accepted_orders o JOIN accepted_verdicts v ON v.key = o.key
WHERE o.state = 'CREATED' AND abs(epoch_us(o.ts) - epoch_us(v.ts)) <= 300000000
