SELECT repo, number, title, author, created_at, merged_at,
  (SELECT count(*) FROM reviews r WHERE r.repo = p.repo AND r.pr_number = p.number) AS review_count
FROM pull_requests p
