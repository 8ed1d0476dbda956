WITH s AS (SELECT metric, day, CAST(round(TRY_CAST(value_text AS DECIMAL(38, 18)), 4) AS DOUBLE) AS rate FROM (WITH v AS (SELECT row_id, metric_set, make_date(start_time."year", start_time."month", start_time."day") AS day,
  CASE metric_set WHEN 'crashRateMetricSet' THEN 'crashRate' WHEN 'anrRateMetricSet' THEN 'anrRate' END AS metric, metrics FROM vitals_rows),
m AS (SELECT row_id, metric_set, day, metric, list_filter(metrics, lambda x: x.metric = metric)[1] AS e FROM v)
SELECT row_id, metric_set, day, metric, CASE WHEN e.decimalValue IS NOT NULL THEN e.decimalValue."value" ELSE e."value" END AS value_text FROM m) x
WHERE metric IS NOT NULL AND day BETWEEN DATE '2026-05-11' AND DATE '2026-06-07'),
c AS (SELECT day, rate FROM s WHERE metric = 'crashRate'), a AS (SELECT day, rate FROM s WHERE metric = 'anrRate')
SELECT c.day, CAST(round(CAST(c.rate AS DECIMAL(38, 18)) * 100, 3) AS DOUBLE) AS crash_pct,
  CAST(round(CAST(a.rate AS DECIMAL(38, 18)) * 100, 3) AS DOUBLE) AS anr_pct FROM c LEFT JOIN a ON a.day = c.day
