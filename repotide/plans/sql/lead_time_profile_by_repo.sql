SELECT repo, count(*) AS merged_count,
  list(lead_seconds ORDER BY lead_seconds)[(50 * count(*) + 99) // 100] AS p50_seconds,
  list(lead_seconds ORDER BY lead_seconds)[(90 * count(*) + 99) // 100] AS p90_seconds,
  list(lead_seconds ORDER BY lead_seconds)[(99 * count(*) + 99) // 100] AS p99_seconds,
  count(*) FILTER (bucket = '0-4h') AS under_4h,
  count(*) FILTER (bucket = '4-12h') AS under_12h,
  count(*) FILTER (bucket = '12-24h') AS under_24h,
  count(*) FILTER (bucket = '1-3d') AS under_3d,
  count(*) FILTER (bucket = '3-7d') AS under_7d,
  count(*) FILTER (bucket = '7d+') AS from_7d
FROM $pr_lead_times
GROUP BY repo
