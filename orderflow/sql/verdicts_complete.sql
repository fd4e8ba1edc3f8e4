SELECT key, count(*) AS verdicts, count(*) >= 3 AS finished FROM accepted_verdicts WHERE key IS NOT NULL GROUP BY key
