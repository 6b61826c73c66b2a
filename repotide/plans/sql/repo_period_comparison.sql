WITH events AS (
  SELECT *,
    floor(((SELECT epoch(max(created_at)) FROM pull_requests) - epoch(happened_at)) / (30 * 86400))
      AS periods_ago
  FROM (
    SELECT repo, committed_at AS happened_at, sha, NULL AS seconds FROM commits
    UNION ALL
    SELECT repo, merged_at, NULL, epoch(merged_at) - epoch(created_at) FROM pull_requests
  )
)
SELECT *, rank() OVER (ORDER BY commits_now - commits_before DESC) AS growth_rank
FROM (
  SELECT repo,
    count(sha) FILTER (periods_ago = 0) AS commits_now,
    count(sha) FILTER (periods_ago = 1) AS commits_before,
    count(seconds) FILTER (periods_ago = 0) AS merges_now,
    count(seconds) FILTER (periods_ago = 1) AS merges_before,
    avg(seconds) FILTER (periods_ago = 0) / 3600 AS lead_hours_now,
    avg(seconds) FILTER (periods_ago = 1) / 3600 AS lead_hours_before
  FROM events
  WHERE periods_ago IN (0, 1)
  GROUP BY repo
)
