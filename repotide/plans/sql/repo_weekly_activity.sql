WITH events AS (
  SELECT repo, kind, date_trunc('week', happened_at)::DATE AS week_start
  FROM (
    SELECT repo, 'commit' AS kind, committed_at AS happened_at FROM commits
    UNION ALL SELECT repo, 'opened', created_at FROM pull_requests
    UNION ALL SELECT repo, 'merged', merged_at FROM pull_requests
    UNION ALL SELECT repo, 'review', submitted_at FROM (SELECT DISTINCT * FROM reviews)
  )
  WHERE happened_at IS NOT NULL
), weeks AS (
  SELECT repo, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
    AS week_start
  FROM events GROUP BY repo
)
SELECT *,
  (sum(commit_count) OVER (PARTITION BY repo ORDER BY week_start ROWS 3 PRECEDING))::BIGINT
    AS commits_4w
FROM (
  SELECT repo, week_start,
    count(*) FILTER (kind = 'commit') AS commit_count,
    count(*) FILTER (kind = 'opened') AS prs_opened,
    count(*) FILTER (kind = 'merged') AS prs_merged,
    count(*) FILTER (kind = 'review') AS distinct_reviews
  FROM weeks LEFT JOIN events USING (repo, week_start)
  GROUP BY repo, week_start
)
