SELECT k.key AS day, CAST(TRY_CAST(json_extract_string(payload, '$.byDay."' || k.key || '"') AS DECIMAL(38, 6)) AS BIGINT) AS n
FROM snapshot_sections, LATERAL (SELECT unnest(json_keys(payload, '$.byDay')) AS key) k WHERE section = 'reachoutHistory'
