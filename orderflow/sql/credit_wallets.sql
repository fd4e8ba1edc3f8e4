WITH credits AS (
  SELECT name, sum(amount) AS amount, min(seq) AS first_seq FROM wallet_credits GROUP BY name
),
base AS (SELECT coalesce(max(id), -1) AS m FROM wallet_balances),
opened AS (
  SELECT base.m + row_number() OVER (ORDER BY first_seq) AS id, name, 10000::BIGINT AS balance,
    base.m + row_number() OVER (ORDER BY first_seq) AS pos
  FROM credits, base WHERE name NOT IN (SELECT name FROM wallet_balances)
),
tbl AS (
  SELECT id, name, balance, pos FROM wallet_balances UNION ALL SELECT * FROM opened
),
firsts AS (SELECT name, min(pos) AS pos FROM tbl GROUP BY name)
SELECT t.id, t.name, (t.balance + CASE WHEN f.pos IS NOT NULL THEN coalesce(c.amount, 0) ELSE 0 END)::BIGINT AS balance, t.pos
FROM tbl t LEFT JOIN firsts f ON f.name = t.name AND f.pos = t.pos LEFT JOIN credits c ON c.name = t.name
