WITH t AS (SELECT
  (SELECT count(*) FROM users) AS app_opens,
  (SELECT count(DISTINCT user_id) FROM activity_logs) AS ever_active,
  (SELECT count(DISTINCT user_id) FROM activity_logs WHERE created_at >= TIMESTAMPTZ '2026-06-09 12:00:00+00' - INTERVAL 30 DAY) AS mau30)
SELECT (CASE WHEN (app_opens) > 0 THEN sign(ever_active) * ((2 * 1000 * abs(ever_active) + (app_opens)) // (2 * (app_opens))) / 10.0 END) AS activation_pct, app_opens - ever_active AS leaked,
       (CASE WHEN (ever_active) > 0 THEN sign(mau30) * ((2 * 1000 * abs(mau30) + (ever_active)) // (2 * (ever_active))) / 10.0 END) AS active30_pct, (CASE WHEN (app_opens) > 0 THEN sign(mau30) * ((2 * 1000 * abs(mau30) + (app_opens)) // (2 * (app_opens))) / 10.0 END) AS mau_share_pct FROM t
