SELECT substring(ts, 1, 10) AS day, count(*) AS n FROM (SELECT row_id, cells[1] AS ts, cells[8] AS change_type FROM sheet_rows) s
WHERE ts IS NOT NULL AND ts <> '' AND (change_type IS NULL OR change_type NOT IN ('system', 'error')) GROUP BY 1
