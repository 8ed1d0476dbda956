WITH il AS (SELECT arg_max(run_id, (fetched_at, run_id)) AS run_id FROM ios_review_pages),
pl AS (SELECT arg_max(run_id, (fetched_at, run_id)) AS run_id FROM play_review_pages),
ir AS (SELECT 'ios' AS store, row_number() OVER (ORDER BY page_no, p.pos) AS rank, p.r.attributes.rating AS rating, p.r.attributes.title AS title,
         coalesce(substring(p.r.attributes.body, 1, 120), '') AS body, p.r.attributes.territory AS territory, CAST(NULL AS VARCHAR) AS device, CAST(NULL AS VARCHAR) AS author
       FROM ios_review_pages, LATERAL (SELECT unnest(data) AS r, generate_subscripts(data, 1) AS pos) p WHERE run_id = (SELECT run_id FROM il)),
pr AS (SELECT 'play' AS store, row_number() OVER (ORDER BY p.pos) AS rank, p.r."comments"[1].userComment.starRating AS rating, CAST(NULL AS VARCHAR) AS title,
         coalesce(substring(p.r."comments"[1].userComment."text", 1, 120), '') AS body, CAST(NULL AS VARCHAR) AS territory,
         p.r."comments"[1].userComment.deviceMetadata.productName AS device, CAST(NULL AS VARCHAR) AS author
       FROM play_review_pages, LATERAL (SELECT unnest(reviews) AS r, generate_subscripts(reviews, 1) AS pos) p WHERE run_id = (SELECT run_id FROM pl)),
rr AS (SELECT * FROM ir WHERE rank <= 6 UNION ALL SELECT * FROM pr WHERE rank <= 6)
SELECT store, CAST(rank AS INTEGER) AS rank, rating, title, body, territory, device, author FROM rr
