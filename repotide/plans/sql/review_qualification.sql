SELECT r.repo, pr_number, reviewer, submitted_at, state,
  CASE WHEN contains(lower(reviewer), '[bot]') THEN 'bot'
       WHEN p.number IS NULL THEN 'unknown_pr'
       WHEN reviewer = author THEN 'self'
       WHEN state NOT IN ('APPROVED', 'CHANGES_REQUESTED', 'COMMENTED') THEN 'other_state'
       ELSE 'qualifying' END AS verdict
FROM reviews r
LEFT JOIN pull_requests p ON p.repo = r.repo AND p.number = r.pr_number
