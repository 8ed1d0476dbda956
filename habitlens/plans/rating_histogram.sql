WITH r AS (SELECT 'ios' AS store, rating FROM (SELECT run_id, page_no, fetched_at, CAST((page_no - 1) * 200 + p.pos AS INTEGER) AS seq, p.r.id AS review_id, p.r.attributes.rating AS rating,
  p.r.attributes.title AS title, p.r.attributes.body AS body, p.r.attributes.territory AS territory
FROM ios_review_pages, LATERAL (SELECT unnest(data) AS r, generate_subscripts(data, 1) AS pos) p WHERE page_no <= 8) UNION ALL SELECT 'play', rating FROM (SELECT run_id, fetched_at, CAST(p.pos AS INTEGER) AS seq, p.r.reviewId AS review_id, p.r."comments"[1].userComment.starRating AS rating,
  p.r."comments"[1].userComment."text" AS "text", p.r."comments"[1].userComment.deviceMetadata.productName AS device, p.r.authorName AS author
FROM play_review_pages, LATERAL (SELECT unnest(reviews) AS r, generate_subscripts(reviews, 1) AS pos) p WHERE p.pos <= 100)),
dim AS (SELECT store, CAST(stars AS INTEGER) AS stars FROM (VALUES ('ios'), ('play')) s(store), range(1, 6) t(stars)),
n AS (SELECT store, rating AS stars, count(*) AS n FROM r WHERE rating BETWEEN 1 AND 5 GROUP BY 1, 2)
SELECT dim.store, dim.stars, coalesce(n.n, 0) AS n FROM dim LEFT JOIN n ON n.store = dim.store AND n.stars = dim.stars
