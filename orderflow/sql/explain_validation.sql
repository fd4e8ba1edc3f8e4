WITH quorums AS (
SELECT * FROM (
  WITH v AS (
    SELECT * FROM accepted_verdicts WHERE key IS NOT NULL
  ),
  marked AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 300000000 THEN 1 ELSE 0 END AS starts
    FROM v WINDOW w AS (PARTITION BY key ORDER BY ts, partition, "offset")
  ),
  numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY ts, partition, "offset" ROWS UNBOUNDED PRECEDING) AS session_no FROM marked
  ),
  passes AS (
    SELECT *, row_number() OVER (PARTITION BY key, session_no ORDER BY ts, partition, "offset") AS pass_no
    FROM numbered WHERE pass
  )
  SELECT p.key, (SELECT min(n.ts) FROM numbered n WHERE n.key = p.key AND n.session_no = p.session_no) AS session_start, p.ts AS quorum_ts
  FROM passes p WHERE p.pass_no = 3
)),
votes AS (
  SELECT key, count(*) AS verdicts, count(*) FILTER (pass) AS passes,
    coalesce(list_sort(list(DISTINCT analysed_from) FILTER (NOT pass)), []) AS failed_rules
  FROM accepted_verdicts WHERE key IS NOT NULL GROUP BY key
),
submitted AS (SELECT key, count(*) AS submissions FROM accepted_orders WHERE state = 'CREATED' GROUP BY key),
near AS (
  SELECT DISTINCT o.key FROM accepted_orders o JOIN quorums q ON q.key = o.key
  WHERE o.state = 'CREATED' AND abs(epoch_us(o.ts) - epoch_us(q.quorum_ts)) <= 300000000
)
SELECT s.key, submissions, coalesce(verdicts, 0) AS verdicts, coalesce(passes, 0) AS passes, coalesce(failed_rules, []) AS failed_rules,
  CASE
    WHEN s.key IN (SELECT key FROM near) THEN CASE WHEN len(failed_rules) > 0 THEN 'OVERRULED' ELSE 'VALIDATED' END
    WHEN verdicts IS NULL THEN 'UNJUDGED'
    WHEN passes < 3 THEN CASE WHEN len(failed_rules) > 0 THEN 'REFUSED' ELSE 'INCOMPLETE' END
    WHEN s.key NOT IN (SELECT key FROM quorums) THEN 'SCATTERED'
    ELSE 'TOO_FAR'
  END AS finding
FROM submitted s LEFT JOIN votes v ON v.key = s.key
