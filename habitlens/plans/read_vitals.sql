WITH v AS (SELECT row_id, metric_set, make_date(start_time."year", start_time."month", start_time."day") AS day,
  CASE metric_set WHEN 'crashRateMetricSet' THEN 'crashRate' WHEN 'anrRateMetricSet' THEN 'anrRate' END AS metric, metrics FROM vitals_rows),
m AS (SELECT row_id, metric_set, day, metric, list_filter(metrics, lambda x: x.metric = metric)[1] AS e FROM v)
SELECT row_id, metric_set, day, metric, CASE WHEN e.decimalValue IS NOT NULL THEN e.decimalValue."value" ELSE e."value" END AS value_text FROM m
