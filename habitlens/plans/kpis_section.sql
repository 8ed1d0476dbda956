WITH d AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(DISTINCT user_id) AS dau, count(*) AS checkins
FROM activity_logs WHERE created_at >= TIMESTAMPTZ '2026-06-09 12:00:00+00' - INTERVAL 90 DAY AND created_at < TIMESTAMPTZ '2026-06-09 00:00:00+00' GROUP BY 1),
t AS (SELECT
  (SELECT count(*) FROM users) AS app_opens,
  (SELECT count(*) FROM auth_users WHERE CASE WHEN json_valid(raw_app_meta_data) AND json_type(TRY_CAST(raw_app_meta_data AS JSON)) = 'OBJECT' THEN json_extract_string(raw_app_meta_data, '$.provider') END IS NOT NULL) AS accounts,
  (SELECT count(DISTINCT user_id) FROM activity_logs) AS ever_active,
  (SELECT count(*) FROM activity_logs WHERE created_at >= TIMESTAMPTZ '2026-06-09 12:00:00+00' - INTERVAL 24 HOUR) AS checkins24,
  (SELECT count(DISTINCT user_id) FROM activity_logs WHERE created_at >= TIMESTAMPTZ '2026-06-09 12:00:00+00' - INTERVAL 30 DAY) AS mau30,
  (SELECT count(*) FROM subscriptions WHERE status IS NOT NULL AND status <> 'free') AS paying,
  coalesce((SELECT arg_max(dau, day) FROM d), (SELECT TRY_CAST(max(json_extract_string(payload, '$.dauLatest')) AS BIGINT) FROM snapshot_sections WHERE section = 'kpis')) AS dau_latest,
  (SELECT count(*) FROM d) AS days_tracked)
SELECT app_opens, accounts, (CASE WHEN (app_opens) > 0 THEN sign(ever_active) * ((2 * 1000 * abs(ever_active) + (app_opens)) // (2 * (app_opens))) / 10.0 END) AS activation_pct, mau30, checkins24,
  TRY_CAST((SELECT max(json_extract_string(payload, '$.rating')) FROM snapshot_sections WHERE section = 'kpis') AS DOUBLE) AS rating,
  TRY_CAST((SELECT max(json_extract_string(payload, '$.reviews')) FROM snapshot_sections WHERE section = 'kpis') AS BIGINT) AS reviews,
  paying, dau_latest, ever_active, app_opens - ever_active AS leaked, (CASE WHEN (ever_active) > 0 THEN sign(mau30) * ((2 * 1000 * abs(mau30) + (ever_active)) // (2 * (ever_active))) / 10.0 END) AS active30 FROM t
