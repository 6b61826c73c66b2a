SELECT repo, number, author, created_at + to_hours(24) AS due_at, answered_at
FROM $answered_pull_requests
WHERE due_at < (SELECT max(created_at) FROM pull_requests)
  AND (merged_at IS NULL OR merged_at > due_at)
  AND (answered_at IS NULL OR answered_at > due_at)
