WITH v AS (
  SELECT * FROM accepted_verdicts WHERE key IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 300000000 THEN 1 ELSE 0 END AS starts
  FROM v WINDOW w AS (PARTITION BY key ORDER BY ts, partition, "offset")
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY ts, partition, "offset" ROWS UNBOUNDED PRECEDING) AS session_no FROM marked
)
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS verdicts, count(*) FILTER (WHERE pass) AS passes
FROM numbered GROUP BY key, session_no
