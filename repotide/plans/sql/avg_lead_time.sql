SELECT coalesce(floor(sum(lead_seconds) / (360 * count(*)) + 0.5) / 10, 0) AS avg_lead_time_hours
FROM $pr_lead_times
