WITH d AS (
  SELECT seq, name, row_number() OVER (PARTITION BY name ORDER BY seq) AS j FROM user_commands WHERE op = 'delete'
),
u AS (
  SELECT name, pos, row_number() OVER (PARTITION BY name ORDER BY pos) AS rk FROM user_profiles
)
SELECT d.seq, d.name, u.pos IS NOT NULL AS deleted, u.pos AS removed_pos
FROM d LEFT JOIN u ON u.name = d.name AND u.rk = d.j
