WITH latest AS (SELECT * FROM $finished_runs ORDER BY run_at DESC LIMIT 1)
SELECT p.repo, number, author, submitted_at AS last_review_at, reviewer AS last_reviewer,
  state AS last_state,
  floor(((SELECT epoch(run_at) FROM latest) - epoch(greatest(created_at, submitted_at))) / 86400)
    ::BIGINT AS idle_days
FROM pull_requests p
LEFT JOIN reviews r ON r.repo = p.repo AND r.pr_number = p.number AND submitted_at IS NOT NULL
WHERE merged_at IS NULL AND created_at < (SELECT cutoff FROM latest)
QUALIFY row_number() OVER (
  PARTITION BY p.repo, number ORDER BY submitted_at DESC, reviewer, state
) = 1
