WITH l AS (SELECT * FROM activity_logs WHERE created_at <= TIMESTAMP '2026-06-09 12:00:00'),
d AS (SELECT DISTINCT user_id, activity_date AS day FROM l),
r AS (SELECT user_id, day, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS k FROM d),
s AS (SELECT user_id, count(*) AS streak FROM r GROUP BY user_id, k HAVING bool_or(day = DATE '2026-06-08') AND max(day) = DATE '2026-06-08'),
h AS (SELECT user_id, hour(created_at) AS h, count(DISTINCT created_at::DATE) AS n FROM l GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, h) = 1),
v AS (SELECT user_id, platform FROM user_devices QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_seen_at DESC, platform DESC NULLS LAST) = 1)
SELECT s.user_id, streak::INT AS streak, h::INT AS usual_hour, nullif(lower(trim(platform)), '') AS platform FROM s JOIN h USING (user_id) LEFT JOIN v USING (user_id) WHERE s.user_id IN (SELECT id FROM users)
