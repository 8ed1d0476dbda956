SELECT log_id, user_id, activity_date, category, status, created_at FROM activity_logs
