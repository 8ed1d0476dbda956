WITH p AS (SELECT location_key,
       CASE WHEN json_valid(response) AND json_type(TRY_CAST(response AS JSON)) = 'OBJECT' THEN json_extract_string(response, '$.country') END AS country,
       CASE WHEN json_valid(response) AND json_type(TRY_CAST(response AS JSON)) = 'OBJECT' THEN json_extract_string(response, '$.country_code') END AS country_code
FROM location_cache)
SELECT location_key, country, country_code, coalesce(trim(country) <> '', false) AS valid FROM p
