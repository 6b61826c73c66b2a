SELECT repo, lookback_days, count(*) AS merged_count,
  count(*) FILTER (lead_hours > 24 * lookback_days) AS missed_merges,
  avg(lead_seconds) / 3600 AS stored_hours,
  avg(lead_seconds) FILTER (lead_hours <= 24 * lookback_days) / 3600 AS seen_hours
FROM (SELECT *, unnest([30, 90]) AS lookback_days FROM $pr_lead_times)
GROUP BY repo, lookback_days
HAVING missed_merges > 0
