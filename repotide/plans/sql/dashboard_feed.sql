SELECT 'cards' AS panel, unnest(['pr_count', 'commit_count', 'avg_lead_time_hours']) AS label,
  unnest([pr_count, commit_count, avg_lead_time_hours]) AS value, NULL::DOUBLE AS weight
FROM $report_summary
UNION ALL SELECT 'weeks', week, count, NULL FROM $weekly_commits
UNION ALL SELECT 'reviewers', reviewer, count, share FROM $reviewer_share
UNION ALL SELECT 'lead_times', bucket, count, NULL FROM $lead_time_distribution
UNION ALL SELECT 'heatmap', label[:9], count, intensity
  FROM $heatmap_grid JOIN $heatmap_intensity USING (dow, hour, count)
