WITH i AS (SELECT run_id, page_no, fetched_at, CAST((page_no - 1) * 200 + p.pos AS INTEGER) AS seq, p.r.id AS review_id, p.r.attributes.rating AS rating,
  p.r.attributes.title AS title, p.r.attributes.body AS body, p.r.attributes.territory AS territory
FROM ios_review_pages, LATERAL (SELECT unnest(data) AS r, generate_subscripts(data, 1) AS pos) p WHERE page_no <= 8) SELECT run_id, seq, review_id, rating, title, body, territory FROM i
