WITH c AS (SELECT page_id, CAST(p.pos AS INTEGER) AS pos, repo, p.c.sha AS sha, p.c."commit".author.date AS author_date
FROM commit_pages, LATERAL (SELECT unnest(commits) AS c, generate_subscripts(commits, 1) AS pos) p) SELECT count(*) AS total, count(DISTINCT substring(author_date, 1, 10)) AS active_days FROM c
