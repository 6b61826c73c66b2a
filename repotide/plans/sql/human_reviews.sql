SELECT repo, pr_number, reviewer, submitted_at, state
FROM reviews
WHERE NOT contains(lower(reviewer), '[bot]')
