SELECT $pr_count AS pr_count, $commit_count AS commit_count, $avg_lead_time AS avg_lead_time_hours
