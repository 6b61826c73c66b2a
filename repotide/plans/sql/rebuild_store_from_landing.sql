WITH runs AS $finished_runs,
  pull_requests AS (SELECT * FROM main.pull_requests LIMIT 0),
  commits AS (SELECT * FROM main.commits LIMIT 0),
  reviews AS (SELECT * FROM main.reviews LIMIT 0),
  weekly_code_stats AS (SELECT * FROM main.weekly_code_stats LIMIT 0)
SELECT 'pull_requests' AS table_name, repo, number::VARCHAR AS item, author AS person,
  title AS detail, created_at AS happened_at, merged_at,
  NULL::BIGINT AS additions, NULL::BIGINT AS deletions
FROM $merged_pull_requests
UNION ALL
SELECT 'commits', repo, sha, author, NULL, committed_at, NULL, NULL, NULL FROM $merged_commits
UNION ALL
SELECT 'reviews', repo, pr_number::VARCHAR, reviewer, state, submitted_at, NULL, NULL, NULL
FROM $merged_reviews
UNION ALL
SELECT 'weekly_code_stats', repo, week_ts::VARCHAR, NULL, NULL, NULL, NULL, additions, deletions
FROM $merged_weekly_code_stats
