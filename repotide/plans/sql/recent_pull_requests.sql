SELECT repo, number, title, author, created_at, merged_at, review_count
FROM pull_requests
WHERE created_at >= (SELECT max(run_at) - to_hours(24 * 90) FROM collection_runs)
