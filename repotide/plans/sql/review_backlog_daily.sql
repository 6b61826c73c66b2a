SELECT repo, midnight::DATE AS backlog_date, count(*) AS waiting,
  (epoch(midnight) - epoch(min(created_at)))::BIGINT AS oldest_wait_seconds
FROM (
  SELECT *, date_trunc('day', created_at) + to_hours(24 * unnest(range(32))) AS midnight
  FROM $answered_pull_requests
)
WHERE midnight >= created_at
  AND midnight < least(answered_at, merged_at, created_at + to_hours(24 * 30))
GROUP BY repo, midnight
