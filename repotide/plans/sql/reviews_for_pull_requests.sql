SELECT r.repo, pr_number, reviewer, submitted_at, state
FROM reviews r
SEMI JOIN pull_requests p ON p.repo = r.repo AND p.number = r.pr_number
