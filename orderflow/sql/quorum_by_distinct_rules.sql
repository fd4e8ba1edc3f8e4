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
firsts AS (
  SELECT key, session_no, analysed_from, min(ts) AS first_ts FROM numbered WHERE pass GROUP BY key, session_no, analysed_from
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key, session_no ORDER BY first_ts) AS rn FROM firsts
),
sessions AS (
  SELECT key, session_no, min(ts) AS session_start, max(ts) AS session_end FROM numbered GROUP BY key, session_no
)
SELECT s.key, s.session_start, s.session_end, count(*) AS rules, min(r.first_ts) FILTER (WHERE r.rn = 3) AS quorum_ts
FROM sessions s JOIN ranked r ON r.key = s.key AND r.session_no = s.session_no
GROUP BY s.key, s.session_no, s.session_start, s.session_end
HAVING count(*) >= 3
