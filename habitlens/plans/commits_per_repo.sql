WITH c AS (SELECT page_id, CAST(p.pos AS INTEGER) AS pos, repo, p.c.sha AS sha, p.c."commit".author.date AS author_date
FROM commit_pages, LATERAL (SELECT unnest(commits) AS c, generate_subscripts(commits, 1) AS pos) p),
dim AS (SELECT * FROM (VALUES (1, 'tallyhouse/habit-mobile'), (2, 'tallyhouse/habit-backend'), (3, 'northloop/habit-website'), (4, 'tallyhouse/habit-dashboard')) v(ord, repo)),
n AS (SELECT repo, count(*) AS n FROM c GROUP BY repo)
SELECT dim.ord, substring(dim.repo, strpos(dim.repo, '/') + 1) AS name, coalesce(n.n, 0) AS n FROM dim LEFT JOIN n ON n.repo = dim.repo
