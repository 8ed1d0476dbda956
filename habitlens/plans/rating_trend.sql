WITH i AS (SELECT fetched_at, page_id, unnest(data) AS r, generate_subscripts(data, 1) AS k FROM ios_review_pages),
p AS (SELECT fetched_at, page_id, unnest(reviews) AS r, generate_subscripts(reviews, 1) AS k FROM play_review_pages),
li AS (SELECT r FROM i WHERE r.id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY fetched_at DESC, page_id DESC, k DESC) = 1),
lp AS (SELECT r FROM p WHERE r.reviewId IS NOT NULL QUALIFY row_number() OVER (PARTITION BY r.reviewId ORDER BY fetched_at DESC, page_id DESC, k DESC) = 1),
a AS (SELECT 'ios' AS store, TRY_CAST(left(r.attributes.createdDate, 10) AS DATE) AS d, r.attributes.rating AS rating, NULL::BIGINT AS replied FROM li
  UNION ALL SELECT 'play', DATE '1970-01-01' + (r.comments[1].userComment.lastModified.seconds // 86400)::INT, r.comments[1].userComment.starRating,
    coalesce(list_bool_or(list_transform(r.comments, lambda c: c.developerComment.text IS NOT NULL)), false)::BIGINT FROM lp)
SELECT store, date_trunc('month', d)::DATE AS month, count(*) AS reviews, count(*) FILTER (rating BETWEEN 1 AND 5) AS rated,
  floor(100.0 * sum(rating) FILTER (rating BETWEEN 1 AND 5) / count(*) FILTER (rating BETWEEN 1 AND 5) + 0.5 + 1e-9) / 100.0 AS rating, sum(replied)::BIGINT AS replied
FROM a GROUP BY 1, 2
