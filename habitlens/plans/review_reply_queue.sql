WITH p AS (SELECT fetched_at, page_id, unnest(reviews) AS r, generate_subscripts(reviews, 1) AS k FROM play_review_pages),
l AS (SELECT r FROM p WHERE r.reviewId IS NOT NULL QUALIFY row_number() OVER (PARTITION BY r.reviewId ORDER BY fetched_at DESC, page_id DESC, k DESC) = 1),
q AS (SELECT r.reviewId AS review_id, CASE WHEN r.comments[1].userComment.starRating BETWEEN 1 AND 5 THEN r.comments[1].userComment.starRating END AS rating,
  r.comments[1].userComment.text AS text, r.comments[1].userComment.lastModified.seconds AS written
  FROM l WHERE NOT coalesce(list_bool_or(list_transform(r.comments, lambda c: c.developerComment.text IS NOT NULL)), false))
SELECT row_number() OVER (ORDER BY rating NULLS LAST, written DESC NULLS LAST, review_id) AS place, * FROM q
