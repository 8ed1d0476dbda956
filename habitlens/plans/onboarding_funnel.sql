WITH o AS (SELECT id, created_at AS t0 FROM users),
a AS (SELECT o.*, (SELECT min(created_at) FROM auth_users u WHERE u.id = o.id AND json_extract_string(raw_app_meta_data, '$.provider') IS NOT NULL AND created_at >= t0) AS t1 FROM o),
l AS (SELECT a.id, g.created_at, dense_rank() OVER (PARTITION BY a.id ORDER BY g.created_at::DATE) AS k FROM a JOIN activity_logs g ON g.user_id = a.id AND g.created_at >= t1),
c AS (SELECT id, min(created_at) AS t2, min(created_at) FILTER (k = 7) AS t3 FROM l GROUP BY id),
p AS (SELECT a.*, t2, t3, (SELECT min(started_at) FROM subscription_periods s WHERE s.user_id = a.id AND status <> 'free' AND started_at >= t3) AS t4 FROM a LEFT JOIN c USING (id)),
s AS (SELECT date_trunc('month', t0)::DATE AS month, unnest([{'step': 'opened', 't': t0, 'b': NULL}, {'step': 'account', 't': t1, 'b': t0}, {'step': 'checkin', 't': t2, 'b': t1},
  {'step': 'habit', 't': t3, 'b': t2}, {'step': 'paid', 't': t4, 'b': t3}], recursive := true) FROM p)
SELECT month, step, count(t) AS users, (2000 * count(t) + count(*)) // (2 * count(*)) / 10.0 AS pct,
  quantile_disc(CASE WHEN t IS NOT NULL THEN (epoch_us(t) - epoch_us(b) + 3599999999) // 3600000000 END, 0.5)::BIGINT AS median_hours
FROM s GROUP BY 1, 2
