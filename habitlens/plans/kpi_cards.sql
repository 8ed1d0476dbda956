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
  (SELECT count(*) FROM d) AS days_tracked),
ir AS (SELECT rating FROM (SELECT run_id, page_no, fetched_at, CAST((page_no - 1) * 200 + p.pos AS INTEGER) AS seq, p.r.id AS review_id, p.r.attributes.rating AS rating,
  p.r.attributes.title AS title, p.r.attributes.body AS body, p.r.attributes.territory AS territory
FROM ios_review_pages, LATERAL (SELECT unnest(data) AS r, generate_subscripts(data, 1) AS pos) p WHERE page_no <= 8) WHERE rating BETWEEN 1 AND 5),
ios AS (SELECT coalesce((CASE WHEN ((SELECT count(*) FROM ir)) > 0 THEN sign((SELECT sum(rating) FROM ir)) * ((2 * 100 * abs((SELECT sum(rating) FROM ir)) + ((SELECT count(*) FROM ir))) // (2 * ((SELECT count(*) FROM ir)))) / 100.0 END),
  TRY_CAST((SELECT max(json_extract_string(payload, '$.rating')) FROM snapshot_sections WHERE section = 'kpis') AS DOUBLE)) AS r)
SELECT 1 AS ord, 'app_opens' AS metric, CAST(app_opens AS DOUBLE) AS value FROM t UNION ALL
SELECT 2, 'activation_pct', (CASE WHEN (app_opens) > 0 THEN sign(ever_active) * ((2 * 1000 * abs(ever_active) + (app_opens)) // (2 * (app_opens))) / 10.0 END) FROM t UNION ALL
SELECT 3, 'mau30', CAST(mau30 AS DOUBLE) FROM t UNION ALL
SELECT 4, 'dau_latest', CAST(dau_latest AS DOUBLE) FROM t UNION ALL
SELECT 5, 'ios_rating', (SELECT r FROM ios) FROM t UNION ALL
SELECT 6, 'paying', CAST(paying AS DOUBLE) FROM t UNION ALL
SELECT 7, 'days_tracked', CAST(days_tracked AS DOUBLE) FROM t
