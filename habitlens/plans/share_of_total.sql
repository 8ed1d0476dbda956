WITH c AS (SELECT status, count(*) AS n FROM activity_logs WHERE created_at >= TIMESTAMPTZ '2026-06-09 12:00:00+00' - INTERVAL 30 DAY GROUP BY status)
SELECT status, n, (CASE WHEN ((SELECT sum(n) FROM c)) > 0 THEN sign(n) * ((2 * 10000 * abs(n) + ((SELECT sum(n) FROM c))) // (2 * ((SELECT sum(n) FROM c)))) / 100.0 END) AS pct FROM c
