WITH g AS (SELECT category, count(*) AS total, count(*) FILTER (WHERE status = 'on_time') AS ot,
  count(*) FILTER (WHERE status = 'late') AS lt, count(*) FILTER (WHERE status = 'missed') AS ms
  FROM activity_logs WHERE activity_date BETWEEN DATE '2026-05-10' AND DATE '2026-06-09' GROUP BY category),
o AS (SELECT *, CASE category WHEN 'fajr' THEN 1 WHEN 'dhuhr' THEN 2 WHEN 'asr' THEN 3 WHEN 'maghrib' THEN 4 WHEN 'isha' THEN 5 END AS pos FROM g)
SELECT CAST(coalesce(pos, 5 + row_number() OVER (PARTITION BY pos IS NULL ORDER BY category)) AS INTEGER) AS ord, category, total,
  (CASE WHEN (total) > 0 THEN sign(ot) * ((2 * 1000 * abs(ot) + (total)) // (2 * (total))) / 10.0 END) AS on_time_pct, (CASE WHEN (total) > 0 THEN sign(lt) * ((2 * 1000 * abs(lt) + (total)) // (2 * (total))) / 10.0 END) AS late_pct, (CASE WHEN (total) > 0 THEN sign(ms) * ((2 * 1000 * abs(ms) + (total)) // (2 * (total))) / 10.0 END) AS missed_pct FROM o
