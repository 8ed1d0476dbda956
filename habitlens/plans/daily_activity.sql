SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(DISTINCT user_id) AS dau, count(*) AS checkins
FROM activity_logs WHERE created_at >= TIMESTAMPTZ '2026-06-09 12:00:00+00' - INTERVAL 90 DAY AND created_at < TIMESTAMPTZ '2026-06-09 00:00:00+00' GROUP BY 1
