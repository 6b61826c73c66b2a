SELECT repo, floor(sum(turnaround_seconds) / (360 * count(*)) + 0.5) / 10 AS avg_hours
FROM $pr_turnaround
GROUP BY repo
