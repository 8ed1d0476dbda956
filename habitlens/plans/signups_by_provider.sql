SELECT CAST(timezone('UTC', u.created_at) AS DATE) AS day,
  count(*) FILTER (WHERE p IS NULL) AS anon, count(*) FILTER (WHERE p = 'google') AS google, count(*) FILTER (WHERE p = 'apple') AS apple
FROM users u JOIN (SELECT id, CASE WHEN json_valid(raw_app_meta_data) AND json_type(TRY_CAST(raw_app_meta_data AS JSON)) = 'OBJECT' THEN json_extract_string(raw_app_meta_data, '$.provider') END AS p FROM auth_users) au ON au.id = u.id
WHERE u.created_at >= TIMESTAMPTZ '2026-06-09 12:00:00+00' - INTERVAL 140 DAY AND u.created_at < TIMESTAMPTZ '2026-06-09 00:00:00+00' GROUP BY 1
