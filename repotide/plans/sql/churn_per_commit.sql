SELECT w.repo, week_ts, churn, count(sha) AS commit_count, count(DISTINCT author) AS commit_authors,
  churn / nullif(count(sha), 0) AS churn_per_commit
FROM (SELECT *, additions + deletions AS churn FROM weekly_code_stats) w
LEFT JOIN commits c
  ON c.repo = w.repo AND epoch(committed_at) >= week_ts AND epoch(committed_at) < week_ts + 604800
GROUP BY w.repo, week_ts, churn
