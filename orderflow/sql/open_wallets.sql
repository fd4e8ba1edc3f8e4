WITH names AS (
  SELECT name, min(pos) AS first_pos FROM user_profiles GROUP BY name
),
missing AS (
  SELECT * FROM names WHERE name NOT IN (SELECT name FROM wallet_balances)
),
base AS (SELECT coalesce(max(id), -1) AS m FROM wallet_balances)
SELECT id, name, balance, pos FROM wallet_balances
UNION ALL
SELECT base.m + row_number() OVER (ORDER BY first_pos), name, 10000, base.m + row_number() OVER (ORDER BY first_pos)
FROM missing, base
