WITH l AS (SELECT created_at::DATE AS day, count(*) AS c, count(DISTINCT user_id) AS u FROM activity_logs WHERE created_at < TIMESTAMP '2026-06-09' GROUP BY 1),
n AS (SELECT created_at::DATE AS day, count(*) AS c FROM users WHERE created_at < TIMESTAMP '2026-06-09' GROUP BY 1),
sl AS (SELECT unnest(generate_series((SELECT min(day) FROM l), DATE '2026-06-08', INTERVAL 1 DAY))::DATE AS day),
sn AS (SELECT unnest(generate_series((SELECT min(day) FROM n), DATE '2026-06-08', INTERVAL 1 DAY))::DATE AS day),
v AS (SELECT make_date(start_time.year, start_time.month, start_time.day) AS day, CASE metric_set WHEN 'crashRateMetricSet' THEN 'crashRate' WHEN 'anrRateMetricSet' THEN 'anrRate' END AS series,
  list_filter(metrics, lambda m: m.metric = CASE metric_set WHEN 'crashRateMetricSet' THEN 'crashRate' WHEN 'anrRateMetricSet' THEN 'anrRate' END)[1] AS m FROM vitals_rows),
r AS (SELECT series, day, max(round(TRY_CAST(CASE WHEN m.decimalValue IS NOT NULL THEN m.decimalValue.value ELSE m.value END AS DECIMAL(38, 18)), 4)) AS x FROM v WHERE series IS NOT NULL AND day < DATE '2026-06-09' GROUP BY 1, 2),
s AS (SELECT 'checkins' AS series, day, coalesce(c, 0)::DECIMAL(20, 4) AS x FROM sl LEFT JOIN l USING (day) UNION ALL SELECT 'dau', day, coalesce(u, 0) FROM sl LEFT JOIN l USING (day)
  UNION ALL SELECT 'signups', day, coalesce(c, 0) FROM sn LEFT JOIN n USING (day) UNION ALL SELECT series, day, x::DECIMAL(20, 4) FROM r WHERE x IS NOT NULL),
m AS (SELECT s.series, s.day, s.x, CASE WHEN count(b.x) >= 4 THEN median(b.x::DOUBLE) END AS med, list(b.x) AS old
  FROM s LEFT JOIN s b ON b.series = s.series AND b.day < s.day AND b.day >= s.day - 84 AND (s.day - b.day) % 7 = 0 GROUP BY ALL),
d AS (SELECT *, CASE WHEN med IS NOT NULL THEN list_median(list_transform(old, lambda o: abs(o::DOUBLE - med))) END AS spread FROM m)
SELECT series, day, x::DOUBLE AS value, med AS usual, spread, coalesce(abs(x::DOUBLE - med) > 5 * spread + 1e-9 AND abs(x::DOUBLE - med) > med / 2 + 1e-9, false) AS unusual FROM d
