SELECT count(*) AS commit_count FROM commits
