WITH r AS (SELECT 'ios' AS store, rating FROM (SELECT run_id, page_no, fetched_at, CAST((page_no - 1) * 200 + p.pos AS INTEGER) AS seq, p.r.id AS review_id, p.r.attributes.rating AS rating,
  p.r.attributes.title AS title, p.r.attributes.body AS body, p.r.attributes.territory AS territory
FROM ios_review_pages, LATERAL (SELECT unnest(data) AS r, generate_subscripts(data, 1) AS pos) p WHERE page_no <= 8) UNION ALL SELECT 'play', rating FROM (SELECT run_id, fetched_at, CAST(p.pos AS INTEGER) AS seq, p.r.reviewId AS review_id, p.r."comments"[1].userComment.starRating AS rating,
  p.r."comments"[1].userComment."text" AS "text", p.r."comments"[1].userComment.deviceMetadata.productName AS device, p.r.authorName AS author
FROM play_review_pages, LATERAL (SELECT unnest(reviews) AS r, generate_subscripts(reviews, 1) AS pos) p WHERE p.pos <= 100)),
dim AS (SELECT * FROM (VALUES ('ios'), ('play')) s(store)),
g AS (SELECT store, count(*) AS reviews, sum(rating) AS total, count(*) FILTER (WHERE rating = 1) AS d1, count(*) FILTER (WHERE rating = 2) AS d2,
  count(*) FILTER (WHERE rating = 3) AS d3, count(*) FILTER (WHERE rating = 4) AS d4, count(*) FILTER (WHERE rating = 5) AS d5
  FROM r WHERE rating BETWEEN 1 AND 5 GROUP BY store),
s AS (SELECT dim.store, coalesce(g.reviews, 0) AS reviews, (CASE WHEN (g.reviews) > 0 THEN sign(g.total) * ((2 * 100 * abs(g.total) + (g.reviews)) // (2 * (g.reviews))) / 100.0 END) AS rating,
  coalesce(d1, 0) AS d1, coalesce(d2, 0) AS d2, coalesce(d3, 0) AS d3, coalesce(d4, 0) AS d4, coalesce(d5, 0) AS d5 FROM dim LEFT JOIN g ON g.store = dim.store)
SELECT store, reviews, rating FROM s
