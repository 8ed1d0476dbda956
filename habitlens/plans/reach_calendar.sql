WITH counts AS (SELECT TRY_CAST(day AS DATE) AS day, max(n) AS n FROM (SELECT day, max(n) AS n FROM (SELECT day, n FROM (SELECT k.key AS day, CAST(TRY_CAST(json_extract_string(payload, '$.byDay."' || k.key || '"') AS DECIMAL(38, 6)) AS BIGINT) AS n
FROM snapshot_sections, LATERAL (SELECT unnest(json_keys(payload, '$.byDay')) AS key) k WHERE section = 'reachoutHistory') UNION ALL SELECT day, n FROM (SELECT substring(ts, 1, 10) AS day, count(*) AS n FROM (SELECT row_id, cells[1] AS ts, cells[8] AS change_type FROM sheet_rows) s
WHERE ts IS NOT NULL AND ts <> '' AND (change_type IS NULL OR change_type NOT IN ('system', 'error')) GROUP BY 1)) GROUP BY day) m
  WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY 1 HAVING TRY_CAST(day AS DATE) IS NOT NULL), spine AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-06-15', DATE '2026-06-10', INTERVAL 1 DAY) t(d)),
mx AS (SELECT max(n) AS m FROM counts)
SELECT spine.day, CAST(((spine.day - CAST(dayofweek(spine.day) AS INTEGER)) - (DATE '2025-06-15' - CAST(dayofweek(DATE '2025-06-15') AS INTEGER))) // 7 AS INTEGER) AS week,
  CAST(dayofweek(spine.day) AS INTEGER) AS weekday, coalesce(counts.n, 0) AS n,
  CASE WHEN (SELECT m FROM mx) > 0 THEN coalesce(counts.n, 0) / (SELECT m FROM mx) ELSE 0.0 END AS intensity
FROM spine LEFT JOIN counts ON counts.day = spine.day
