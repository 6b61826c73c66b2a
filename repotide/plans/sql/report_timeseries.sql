SELECT 'weekly_commits' AS section, (row_number() OVER (ORDER BY week))::INTEGER AS position,
  week AS label, count
FROM $weekly_commits
UNION ALL
SELECT 'reviewer_activity', position::INTEGER, reviewer, count
FROM $reviewer_activity
WHERE position <= 10
