WITH ids AS (SELECT id, coalesce(CASE WHEN json_valid(raw_app_meta_data) AND json_type(TRY_CAST(raw_app_meta_data AS JSON)) = 'OBJECT' THEN json_extract_string(raw_app_meta_data, '$.provider') END, 'anonymous') AS provider FROM auth_users),
a AS (SELECT DISTINCT user_id FROM activity_logs),
g AS (SELECT provider, count(*) AS n, count(a.user_id) AS active FROM ids LEFT JOIN a ON a.user_id = ids.id GROUP BY provider),
dim AS (SELECT * FROM (VALUES (1, 'anonymous', 'Anonymous'), (2, 'google', 'Google'), (3, 'apple', 'Apple')) v(ord, provider, label))
SELECT dim.ord, dim.label, coalesce((CASE WHEN (g.n) > 0 THEN sign(g.active) * ((2 * 1000 * abs(g.active) + (g.n)) // (2 * (g.n))) / 10.0 END), 0.0) AS pct, coalesce(g.n, 0) AS n
FROM dim LEFT JOIN g ON g.provider = dim.provider
