WITH d AS (SELECT DISTINCT s.user_id, activity_date AS day, updated_at::DATE AS today FROM streaks s JOIN activity_logs l
    ON l.user_id = s.user_id AND l.created_at <= updated_at AND activity_date <= updated_at::DATE),
starts AS (SELECT *, NOT coalesce(lag(day) OVER w = day - 1, false) AS opens FROM d WINDOW w AS (PARTITION BY user_id ORDER BY day)),
runs AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY day) AS run FROM starts),
sizes AS (SELECT user_id, run, count(*) AS n, max(day) >= any_value(today) - 1 AS live FROM runs GROUP BY user_id, run),
f AS (SELECT user_id, sum(n) AS days, max(n) AS longest, max(n) FILTER (live) AS now FROM sizes GROUP BY user_id)
SELECT s.user_id, current_streak, longest_streak, coalesce(days, 0)::BIGINT AS active_days, coalesce(now, 0)::INT AS actual_current, coalesce(longest, 0)::INT AS actual_longest,
  current_streak IS DISTINCT FROM actual_current OR longest_streak IS DISTINCT FROM actual_longest AS wrong
FROM streaks s LEFT JOIN f ON f.user_id = s.user_id
