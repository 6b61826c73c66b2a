SELECT login, contains(lower(login), '[bot]') AS is_bot, count(number) AS prs_opened,
  count(merged_at) AS prs_merged, count(pr_number) AS reviews_given,
  count(DISTINCT repo) AS repo_count, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at,
  avg(epoch(merged_at) - epoch(created_at)) / 3600 AS avg_lead_time_hours
FROM (
  SELECT *, author AS login, created_at AS seen_at FROM pull_requests
  UNION ALL BY NAME
  SELECT DISTINCT *, reviewer AS login, submitted_at AS seen_at FROM reviews
)
WHERE login NOT IN ('', 'unknown')
GROUP BY login
