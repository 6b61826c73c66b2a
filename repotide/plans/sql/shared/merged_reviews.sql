SELECT repo, pr_number, reviewer, submitted_at, state FROM reviews
UNION ALL
SELECT r.repo, pr_number, reviewer, submitted_at, state
FROM $read_review_pages r
SEMI JOIN $collected_pull_requests p
  ON p.run_at = r.run_at AND p.repo = r.repo AND p.number = r.pr_number
