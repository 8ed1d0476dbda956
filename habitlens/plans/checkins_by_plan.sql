WITH a AS (SELECT user_id, created_at, status, row_number() OVER () AS n FROM activity_logs),
j AS (SELECT a.*, p.status AS plan FROM a LEFT JOIN subscription_periods p ON p.user_id = a.user_id AND p.started_at <= a.created_at AND (p.ended_at > a.created_at OR p.ended_at IS NULL)
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY p.started_at DESC NULLS LAST, p.period_id DESC) = 1)
SELECT date_trunc('month', created_at)::DATE AS month, plan, count(*) AS checkins, count(DISTINCT user_id) AS users,
  (2000 * count(*) FILTER (status = 'on_time') + count(*)) // (2 * count(*)) / 10.0 AS on_time_pct, (2000 * count(*) FILTER (status = 'late') + count(*)) // (2 * count(*)) / 10.0 AS late_pct,
  (2000 * count(*) FILTER (status = 'missed') + count(*)) // (2 * count(*)) / 10.0 AS missed_pct
FROM j GROUP BY 1, 2
