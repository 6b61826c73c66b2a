SELECT repo, lookback_days, count(review_count) AS pr_count,
  coalesce(sum(review_count), 0)::BIGINT AS review_rows, count(sha) AS commit_count
FROM (
  SELECT *, unnest([30, 90]) AS lookback_days
  FROM (SELECT * FROM $with_review_count UNION ALL BY NAME SELECT * FROM commits)
)
WHERE coalesce(created_at, committed_at)
  >= (SELECT max(run_at) FROM collection_runs) - to_hours(24 * lookback_days)
GROUP BY repo, lookback_days
