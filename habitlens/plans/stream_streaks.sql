WITH d AS (SELECT DISTINCT user_id, activity_date AS day FROM activity_logs WHERE activity_date <= DATE '2026-06-09'),
r AS (SELECT user_id, day, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS k FROM d),
s AS (SELECT user_id, count(*) AS n, max(day) AS last FROM r GROUP BY user_id, k)
SELECT user_id, coalesce(max(n) FILTER (last >= DATE '2026-06-08'), 0)::INT AS current_streak, max(n)::INT AS longest_streak, max(last) AS last_day FROM s GROUP BY user_id
