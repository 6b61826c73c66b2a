SELECT repo, count(*) AS pr_count, avg_hours
FROM $pr_turnaround JOIN $turnaround_by_repo USING (repo)
GROUP BY repo, avg_hours
