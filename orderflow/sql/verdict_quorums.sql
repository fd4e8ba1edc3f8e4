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
),
sessions AS (
  SELECT key, session_no, min(ts) AS session_start, max(ts) AS session_end, count(*) FILTER (WHERE pass) AS passes
  FROM numbered GROUP BY key, session_no
)
SELECT s.key, s.session_start, s.session_end, s.passes, p.ts AS quorum_ts
FROM sessions s JOIN passes p ON p.key = s.key AND p.session_no = s.session_no AND p.pass_no = 3
WHERE s.passes >= 3
