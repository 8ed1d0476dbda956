WITH t AS (SELECT
  (SELECT count(*) FROM users) AS app_opens,
  (SELECT count(DISTINCT user_id) FROM activity_logs) AS ever_active,
  (SELECT count(DISTINCT user_id) FROM activity_logs WHERE created_at >= TIMESTAMPTZ '2026-06-09 12:00:00+00' - INTERVAL 30 DAY) AS mau30)
SELECT 'active' AS label, ever_active AS n, (CASE WHEN (app_opens) > 0 THEN sign(ever_active) * ((2 * 10000 * abs(ever_active) + (app_opens)) // (2 * (app_opens))) / 100.0 END) AS pct FROM t
UNION ALL
SELECT 'leaked', app_opens - ever_active, (CASE WHEN (app_opens) > 0 THEN sign(app_opens - ever_active) * ((2 * 10000 * abs(app_opens - ever_active) + (app_opens)) // (2 * (app_opens))) / 100.0 END) FROM t
