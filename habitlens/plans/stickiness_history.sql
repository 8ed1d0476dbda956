WITH a AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-10-01', DATE '2026-06-08' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
pairs AS (SELECT DISTINCT user_id, activity_date FROM activity_logs WHERE activity_date BETWEEN DATE '2025-10-01' - 29 AND DATE '2026-06-08'),
s AS (SELECT a.day, count(DISTINCT p.user_id) FILTER (WHERE p.activity_date = a.day) AS dau, count(DISTINCT p.user_id) AS mau
      FROM a LEFT JOIN pairs p ON p.activity_date BETWEEN a.day - 29 AND a.day GROUP BY a.day)
SELECT day, dau, mau, (CASE WHEN (mau) > 0 THEN sign(dau) * ((2 * 1000 * abs(dau) + (mau)) // (2 * (mau))) / 1000.0 END) AS dau_mau FROM s
