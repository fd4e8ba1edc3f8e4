SELECT analysed_from, CAST(timezone('UTC', ts) AS DATE) AS day, pass, count(*) AS verdicts, count(DISTINCT key) AS orders
FROM accepted_verdicts GROUP BY analysed_from, day, pass
