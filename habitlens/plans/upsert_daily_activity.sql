SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(DISTINCT user_id) AS dau, count(*) AS checkins FROM activity_logs GROUP BY 1
