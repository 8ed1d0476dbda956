WITH u AS (SELECT id, created_at::DATE AS d, date_trunc('week', created_at::DATE)::DATE AS w,
    (SELECT category FROM activity_logs l WHERE l.user_id = users.id ORDER BY created_at, log_id LIMIT 1) AS category
  FROM users WHERE created_at::DATE < DATE '2026-06-08'),
r AS (SELECT u.id, bool_or(activity_date - d BETWEEN 1 AND 2) AS r1, bool_or(activity_date - d BETWEEN 7 AND 9) AS r7, bool_or(activity_date - d BETWEEN 28 AND 31) AS r30
  FROM u JOIN activity_logs l ON l.user_id = u.id AND l.status IN ('on_time', 'late') AND activity_date <= DATE '2026-06-09' GROUP BY u.id),
age AS (SELECT w, DATE '2026-06-09' - max(d) AS days FROM u GROUP BY w)
SELECT u.w AS cohort_week, category, count(*) AS size, round(100.0 * count(*) FILTER (r1) / count(*) + 1e-9, 1)::DOUBLE AS d1,
  CASE WHEN any_value(days) >= 9 THEN round(100.0 * count(*) FILTER (r7) / count(*) + 1e-9, 1)::DOUBLE END AS d7,
  CASE WHEN any_value(days) >= 31 THEN round(100.0 * count(*) FILTER (r30) / count(*) + 1e-9, 1)::DOUBLE END AS d30
FROM u JOIN age ON u.w = age.w LEFT JOIN r ON u.id = r.id GROUP BY u.w, category
