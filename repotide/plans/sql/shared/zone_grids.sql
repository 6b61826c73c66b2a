-- The whole heatmap in each zone of the list `zones` of the caller's one-row relation `viewers`.
WITH cells AS (
  SELECT tz, (cell // 24)::INTEGER AS dow, (cell % 24)::INTEGER AS hour
  FROM (SELECT tz, unnest(range(168)) AS cell FROM (SELECT unnest(zones) AS tz FROM viewers))
), counts AS (
  SELECT tz, dayofweek(timezone(tz, committed_at)) AS dow, hour(timezone(tz, committed_at)) AS hour,
    count(*) AS n
  FROM (SELECT committed_at, unnest((SELECT zones FROM viewers)) AS tz FROM commits)
  GROUP BY ALL
)
SELECT cells.*, coalesce(n, 0) AS count,
  strftime(TIMESTAMP '1970-01-04' + to_hours(24 * cells.dow + cells.hour), '%a %H:00')
    || printf(' — %d commits', count) AS label,
  coalesce(0.15 + 0.85::DOUBLE * n / max(n) OVER (PARTITION BY tz), 0.05) AS intensity
FROM cells LEFT JOIN counts USING (tz, dow, hour)
