SELECT bucket, (row_number() OVER (ORDER BY min(lead_seconds)))::INTEGER AS position,
  count(*) AS count
FROM $pr_lead_times
GROUP BY bucket
