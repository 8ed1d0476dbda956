SELECT
  (SELECT count(*) FROM users) AS app_opens,
  (SELECT count(*) FROM auth_users WHERE CASE WHEN json_valid(raw_app_meta_data) AND json_type(TRY_CAST(raw_app_meta_data AS JSON)) = 'OBJECT' THEN json_extract_string(raw_app_meta_data, '$.provider') END IS NOT NULL) AS accounts,
  (SELECT count(DISTINCT user_id) FROM activity_logs) AS ever_active,
  (SELECT count(*) FROM activity_logs WHERE created_at >= TIMESTAMPTZ '2026-06-09 12:00:00+00' - INTERVAL 24 HOUR) AS checkins24,
  (SELECT count(DISTINCT user_id) FROM activity_logs WHERE created_at >= TIMESTAMPTZ '2026-06-09 12:00:00+00' - INTERVAL 30 DAY) AS mau30,
  (SELECT count(*) FROM subscriptions WHERE status IS NOT NULL AND status <> 'free') AS paying
