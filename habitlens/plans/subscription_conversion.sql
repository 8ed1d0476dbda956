WITH p AS (SELECT DISTINCT user_id FROM subscriptions WHERE status IS NOT NULL AND status <> 'free'),
g AS (SELECT CAST(date_trunc('month', CAST(timezone('UTC', u.created_at) AS DATE)) AS DATE) AS month, count(*) AS users, count(p.user_id) AS paying
      FROM users u LEFT JOIN p ON p.user_id = u.id WHERE u.created_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' GROUP BY 1)
SELECT month, users, paying, (CASE WHEN users > 0 THEN sign(paying) * ((2 * 1000 * abs(paying) + users) // (2 * users)) / 10.0 END) AS pct FROM g
