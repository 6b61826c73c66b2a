SELECT repo, number, submitted_at AS first_review_at, seconds AS turnaround_seconds,
  seconds / 3600 AS turnaround_hours
FROM $qualified
QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY submitted_at NULLS FIRST) = 1
