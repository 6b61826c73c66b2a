SELECT repo,
  count(number) AS pr_count, count(merged_at) AS merged_count,
  count(sha) AS commit_count, count(DISTINCT author) FILTER (sha IS NOT NULL) AS commit_authors,
  count(reviewer) AS review_rows,
  coalesce(sum(additions), 0)::BIGINT AS additions,
  coalesce(sum(deletions), 0)::BIGINT AS deletions,
  coalesce(
    floor(sum(epoch(merged_at) - epoch(created_at)) / (360 * nullif(merged_count, 0)) + 0.5) / 10, 0
  ) AS avg_lead_time_hours,
  max(avg_hours) AS avg_turnaround_hours
FROM (
  SELECT * FROM pull_requests
  UNION ALL BY NAME SELECT * FROM commits
  UNION ALL BY NAME SELECT * FROM reviews
  UNION ALL BY NAME SELECT * FROM weekly_code_stats
  UNION ALL BY NAME SELECT * FROM $turnaround_by_repo
)
GROUP BY repo
