WITH a AS (SELECT CAST(d AS DATE) AS day, CAST(d AS DATE) + INTERVAL 12 HOUR AS t FROM range(DATE '2025-10-01', DATE '2026-06-10', INTERVAL 1 DAY) r(d)),
l AS (SELECT user_id, timezone('UTC', created_at) AS c FROM activity_logs),
au AS (SELECT timezone('UTC', created_at) AS c FROM auth_users WHERE (CASE WHEN json_valid(raw_app_meta_data) AND json_type(TRY_CAST(raw_app_meta_data AS JSON)) = 'OBJECT' THEN json_extract_string(raw_app_meta_data, '$.provider') END) IS NOT NULL)
SELECT a.day,
  (SELECT count(*) FROM users u WHERE timezone('UTC', u.created_at) <= a.t) AS app_opens,
  (SELECT count(*) FROM au WHERE au.c <= a.t) AS accounts,
  (SELECT count(DISTINCT user_id) FROM l WHERE l.c <= a.t) AS ever_active,
  (SELECT count(*) FROM l WHERE l.c BETWEEN a.t - INTERVAL 24 HOUR AND a.t) AS checkins24,
  (SELECT count(DISTINCT user_id) FROM l WHERE l.c BETWEEN a.t - INTERVAL 30 DAY AND a.t) AS mau30
FROM a
