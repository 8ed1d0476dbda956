WITH w AS (SELECT CAST(d AS DATE) AS week FROM range(DATE '2025-09-01', DATE '2026-06-02', INTERVAL 7 DAY) t(d)),
g AS (SELECT CAST(date_trunc('week', activity_date) AS DATE) AS week, count(DISTINCT user_id) AS wau, count(*) AS checkins
      FROM activity_logs WHERE activity_date BETWEEN DATE '2025-09-01' AND DATE '2026-06-07' GROUP BY 1)
SELECT w.week, coalesce(g.wau, 0) AS wau, coalesce(g.checkins, 0) AS checkins FROM w LEFT JOIN g ON g.week = w.week
