WITH events AS (
  SELECT *, unnest(['owner_month', 'owner', 'month', 'total']) AS level
  FROM (
    SELECT repo, 'commit' AS kind, committed_at AS happened_at, author, NULL AS seconds FROM commits
    UNION ALL SELECT repo, 'opened', created_at, NULL, NULL FROM pull_requests
    UNION ALL SELECT repo, 'merged', merged_at, NULL, epoch(merged_at) - epoch(created_at)
      FROM pull_requests WHERE merged_at IS NOT NULL
  )
)
SELECT level,
  if(contains(level, 'owner'), split_part(repo, '/', 1), '*') AS owner,
  if(contains(level, 'month'), strftime(happened_at, '%Y-%m'), '*') AS month,
  count(*) FILTER (kind = 'commit') AS commit_count,
  count(*) FILTER (kind = 'opened') AS prs_opened,
  count(*) FILTER (kind = 'merged') AS prs_merged,
  count(DISTINCT repo) AS active_repos,
  count(DISTINCT author) AS commit_authors,
  avg(seconds) / 3600 AS avg_lead_time_hours
FROM events
GROUP BY ALL
