SELECT sha, repo, author, committed_at
FROM (SELECT * FROM commits UNION ALL BY NAME SELECT * FROM $collected_commits)
QUALIFY row_number() OVER (PARTITION BY sha ORDER BY run_at NULLS FIRST, response_id, position) = 1
