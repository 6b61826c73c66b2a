SELECT 'repo' AS scope, repo, avg_hours FROM $turnaround_by_repo
UNION ALL
SELECT 'overall', '', avg_hours FROM $turnaround_overall
