WITH a AS (SELECT DISTINCT user_id, date_trunc('week', activity_date)::DATE AS week FROM activity_logs WHERE activity_date < DATE '2026-06-08'),
spine AS (SELECT unnest(generate_series((SELECT min(week) FROM a), DATE '2026-06-01', INTERVAL 7 DAY))::DATE AS week),
f AS (SELECT user_id, min(week) AS first FROM a GROUP BY user_id),
c AS (SELECT s.week,
  (SELECT count(*) FROM a WHERE a.week = s.week) AS active,
  (SELECT count(*) FROM f WHERE f.first = s.week) AS new_users,
  (SELECT count(*) FROM a JOIN a b USING (user_id) WHERE a.week = s.week AND b.week = s.week - 7) AS retained,
  (SELECT count(*) FROM a WHERE a.week = s.week - 7) AS before
FROM spine s)
SELECT week, active, new_users, retained, active - new_users - retained AS returned, before - retained AS churned FROM c
