SELECT coalesce(floor(sum(round(avg_hours * 10)) / count(*) + 0.5) / 10, 0) AS avg_hours
FROM $turnaround_by_repo
