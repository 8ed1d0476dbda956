SELECT
  TRY_CAST((SELECT max(json_extract_string(payload, '$.rating')) FROM snapshot_sections WHERE section = 'kpis') AS DOUBLE) AS kpi_rating,
  TRY_CAST((SELECT max(json_extract_string(payload, '$.reviews')) FROM snapshot_sections WHERE section = 'kpis') AS BIGINT) AS kpi_reviews,
  coalesce(nullif(TRY_CAST((SELECT max(json_extract_string(payload, '$.play.ratingAllTime')) FROM snapshot_sections WHERE section = 'stores') AS DOUBLE), 0), 4.82) AS play_rating_all_time,
  coalesce(nullif(TRY_CAST((SELECT max(json_extract_string(payload, '$.play.reviewsAllTime')) FROM snapshot_sections WHERE section = 'stores') AS BIGINT), 0), 94261) AS play_reviews_all_time
