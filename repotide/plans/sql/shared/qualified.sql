-- Each distinct qualifying review with its pull request, and the seconds between the two.
SELECT DISTINCT p.*, reviewer, submitted_at, state,
  (epoch(submitted_at) - epoch(created_at))::BIGINT AS seconds
FROM $qualifying_reviews r
JOIN pull_requests p ON p.repo = r.repo AND p.number = r.pr_number
