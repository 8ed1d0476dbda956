WITH c AS (SELECT page_id, CAST(p.pos AS INTEGER) AS pos, repo, p.c.sha AS sha, p.c."commit".author.date AS author_date
FROM commit_pages, LATERAL (SELECT unnest(commits) AS c, generate_subscripts(commits, 1) AS pos) p),
counts AS (SELECT TRY_CAST(substring(author_date, 1, 10) AS DATE) AS day, count(*) AS n FROM c GROUP BY 1 HAVING day IS NOT NULL), spine AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-06-15', DATE '2026-06-10', INTERVAL 1 DAY) t(d)),
mx AS (SELECT max(n) AS m FROM counts)
SELECT spine.day, CAST(((spine.day - CAST(dayofweek(spine.day) AS INTEGER)) - (DATE '2025-06-15' - CAST(dayofweek(DATE '2025-06-15') AS INTEGER))) // 7 AS INTEGER) AS week,
  CAST(dayofweek(spine.day) AS INTEGER) AS weekday, coalesce(counts.n, 0) AS n,
  CASE WHEN (SELECT m FROM mx) > 0 THEN coalesce(counts.n, 0) / (SELECT m FROM mx) ELSE 0.0 END AS intensity
FROM spine LEFT JOIN counts ON counts.day = spine.day
