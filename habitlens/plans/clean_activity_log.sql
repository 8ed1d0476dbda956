SELECT DISTINCT ON (log_id) log_id, user_id, activity_date, category, status, created_at FROM activity_logs
WHERE user_id IN (SELECT id FROM users UNION ALL SELECT id FROM auth_users)
