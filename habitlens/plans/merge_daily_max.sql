SELECT day, max(n) AS n FROM (SELECT day, n FROM (SELECT k.key AS day, CAST(TRY_CAST(json_extract_string(payload, '$.byDay."' || k.key || '"') AS DECIMAL(38, 6)) AS BIGINT) AS n
FROM snapshot_sections, LATERAL (SELECT unnest(json_keys(payload, '$.byDay')) AS key) k WHERE section = 'reachoutHistory') UNION ALL SELECT day, n FROM (SELECT substring(ts, 1, 10) AS day, count(*) AS n FROM (SELECT row_id, cells[1] AS ts, cells[8] AS change_type FROM sheet_rows) s
WHERE ts IS NOT NULL AND ts <> '' AND (change_type IS NULL OR change_type NOT IN ('system', 'error')) GROUP BY 1)) GROUP BY day
