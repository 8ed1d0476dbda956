WITH c AS (SELECT status, count(*) AS n FROM activity_logs WHERE created_at >= TIMESTAMPTZ '2026-06-09 12:00:00+00' - INTERVAL 30 DAY GROUP BY status)
SELECT status, CASE status WHEN 'on_time' THEN 'On time' WHEN 'late' THEN 'Late' WHEN 'missed' THEN 'Missed' WHEN 'menstruation' THEN 'Menstruation' ELSE status END AS label,
  n, CAST(row_number() OVER (ORDER BY n DESC, status ASC) AS INTEGER) AS rank FROM c
