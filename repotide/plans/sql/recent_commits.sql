SELECT sha, repo, author, committed_at
FROM commits
WHERE committed_at >= (SELECT max(run_at) - to_hours(24 * 90) FROM collection_runs)
