WITH p AS (SELECT run_id, fetched_at, CAST(p.pos AS INTEGER) AS seq, p.r.reviewId AS review_id, p.r."comments"[1].userComment.starRating AS rating,
  p.r."comments"[1].userComment."text" AS "text", p.r."comments"[1].userComment.deviceMetadata.productName AS device, p.r.authorName AS author
FROM play_review_pages, LATERAL (SELECT unnest(reviews) AS r, generate_subscripts(reviews, 1) AS pos) p WHERE p.pos <= 100) SELECT run_id, seq, review_id, rating, "text", device, author FROM p
