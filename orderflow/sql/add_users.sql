WITH adds AS (SELECT * FROM user_commands WHERE op = 'add'),
base AS (SELECT coalesce(max(id), -1) AS mid, coalesce(max(pos), -1) AS mpos FROM user_profiles)
SELECT pos, id, name, age, payment_methods FROM user_profiles
UNION ALL
SELECT base.mpos + row_number() OVER (ORDER BY seq), base.mid + row_number() OVER (ORDER BY seq), name, age, payment_methods
FROM adds, base
