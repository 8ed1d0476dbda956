WITH d AS (SELECT DISTINCT user_id, activity_date AS day FROM activity_logs WHERE activity_date <= DATE '2026-06-09'),
g AS (SELECT user_id, day, grace, coalesce(day - lag(day) OVER (PARTITION BY user_id, grace ORDER BY day) - 1 > grace, true)::INT AS opens FROM d, range(4) r(grace)),
c AS (SELECT user_id, day, grace, sum(opens) OVER (PARTITION BY user_id, grace ORDER BY day) AS k FROM g),
s AS (SELECT user_id, grace, k, count(*) AS n, max(day) AS last FROM c GROUP BY ALL),
u AS (SELECT user_id, grace, max(n) FILTER (DATE '2026-06-09' - last <= grace + 1) AS cur, max(n) AS longest FROM s GROUP BY ALL)
SELECT grace::INT AS grace, count(*) AS users, count(*) FILTER (cur >= 7) AS ge7, (2000 * count(*) FILTER (cur >= 7) + count(*)) // (2 * count(*)) / 10.0 AS pct_ge7,
  count(*) FILTER (cur >= 30) AS ge30, (2000 * count(*) FILTER (cur >= 30) + count(*)) // (2 * count(*)) / 10.0 AS pct_ge30, max(longest)::INT AS longest FROM u GROUP BY grace
