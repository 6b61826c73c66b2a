SELECT * EXCLUDE (first_review_at)
FROM $pr_first_review_turnaround
WHERE first_review_at IS NOT NULL
