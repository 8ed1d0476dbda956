WITH p AS (SELECT location_key,
       CASE WHEN json_valid(response) AND json_type(TRY_CAST(response AS JSON)) = 'OBJECT' THEN json_extract_string(response, '$.country') END AS country,
       CASE WHEN json_valid(response) AND json_type(TRY_CAST(response AS JSON)) = 'OBJECT' THEN json_extract_string(response, '$.country_code') END AS country_code
FROM location_cache), v AS (SELECT * FROM p WHERE country IS NOT NULL AND trim(country) <> ''),
g AS (SELECT country, country_code, count(*) AS cnt FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY cnt DESC, country ASC, country_code ASC NULLS FIRST) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, country, country_code, cnt, (CASE WHEN ((SELECT count(*) FROM v)) > 0 THEN sign(cnt) * ((2 * 10000 * abs(cnt) + ((SELECT count(*) FROM v))) // (2 * ((SELECT count(*) FROM v)))) / 100.0 END) AS pct FROM r WHERE rank <= 15
