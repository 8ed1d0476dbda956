WITH d AS (SELECT user_id, coalesce(nullif(lower(trim(platform)), ''), 'unknown') AS platform, coalesce(nullif(app_version, ''), 'unknown') AS app_version
  FROM user_devices WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_seen_at DESC, platform DESC NULLS LAST, app_version DESC NULLS LAST) = 1),
f AS (SELECT id AS pid, 1 AS o, 0 AS a, 0 AS e, 0 AS c, 0 AS m, 0 AS p FROM users
  UNION ALL SELECT id, 0, CASE WHEN json_extract_string(raw_app_meta_data, '$.provider') IS NOT NULL THEN 1 ELSE 0 END, 0, 0, 0, 0 FROM auth_users
  UNION ALL SELECT user_id, 0, 0, 1, count(*) FILTER (created_at >= TIMESTAMP '2026-06-08 12:00:00'), (max(created_at) >= TIMESTAMP '2026-05-10 12:00:00')::INT, 0 FROM activity_logs GROUP BY user_id
  UNION ALL SELECT user_id, 0, 0, 0, 0, 0, CASE WHEN status <> 'free' THEN 1 ELSE 0 END FROM subscriptions),
g AS (SELECT coalesce(platform, 'unknown') AS platform, coalesce(app_version, 'unknown') AS app_version, sum(o)::BIGINT AS app_opens, sum(a)::BIGINT AS accounts,
  sum(e)::BIGINT AS ever_active, sum(c)::BIGINT AS checkins24, sum(m)::BIGINT AS mau30, sum(p)::BIGINT AS paying FROM f LEFT JOIN d ON user_id = pid GROUP BY 1, 2)
SELECT *, CASE WHEN app_opens > 0 THEN (2000 * ever_active + app_opens) // (2 * app_opens) / 10.0 END AS activation_pct, app_opens - ever_active AS leaked,
  CASE WHEN ever_active > 0 THEN (2000 * mau30 + ever_active) // (2 * ever_active) / 10.0 END AS active30_pct FROM g
