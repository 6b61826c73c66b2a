SELECT DISTINCT repo, merge_date, count(*) OVER (PARTITION BY repo, merge_date) AS merged_count,
  count(*) OVER w AS window_count, avg(seconds) OVER w / 3600 AS mean_hours,
  median(seconds) OVER w / 3600 AS median_hours
FROM (
  SELECT repo, merged_at::DATE AS merge_date, epoch(merged_at) - epoch(created_at) AS seconds
  FROM pull_requests WHERE merged_at IS NOT NULL
)
WINDOW w AS (PARTITION BY repo ORDER BY merge_date RANGE INTERVAL 29 DAY PRECEDING)
