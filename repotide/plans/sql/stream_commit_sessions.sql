WITH gaps AS (
  SELECT *,
    epoch(committed_at) - lag(epoch(committed_at)) OVER (PARTITION BY author ORDER BY committed_at)
      AS gap
  FROM $human_commits
), numbered AS (
  SELECT *, count(*) FILTER (gap > 7200) OVER (PARTITION BY author ORDER BY committed_at) AS session
  FROM gaps
)
SELECT author, min(committed_at) AS started_at, max(committed_at) AS ended_at,
  count(*) AS commit_count, count(DISTINCT repo) AS repo_count
FROM numbered
GROUP BY author, session
