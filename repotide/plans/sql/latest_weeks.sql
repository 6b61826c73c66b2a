SELECT * FROM $weekly_commits ORDER BY week DESC LIMIT 3
