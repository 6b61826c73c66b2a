WITH runs AS (SELECT * FROM $finished_runs ORDER BY run_at LIMIT 1)
SELECT 'prs_collected' AS section, 1 AS position, '' AS label, count(*)::DOUBLE AS value
FROM $collected_pull_requests
UNION ALL
SELECT 'commits_collected', 1, '', count(*) FROM $collected_commits
UNION ALL
SELECT 'avg_lead_time_hours', 1, '',
  coalesce(printf('%.1f', sum(epoch(merged_at) - epoch(created_at)) / (3600 * count(*)))::DOUBLE, 0)
FROM $merged_pull_requests WHERE merged_at IS NOT NULL
UNION ALL
SELECT 'top_reviewers', row_number() OVER (ORDER BY count(*) DESC, reviewer)::INTEGER AS place,
  reviewer, count(*)
FROM $merged_reviews GROUP BY reviewer QUALIFY place <= 3
UNION ALL
SELECT 'latest_weeks', row_number() OVER (ORDER BY week)::INTEGER, week, n
FROM (
  SELECT strftime(committed_at::TIMESTAMP, '%Y-W%W') AS week, count(*) AS n
  FROM $merged_commits GROUP BY week ORDER BY week DESC LIMIT 3
)
