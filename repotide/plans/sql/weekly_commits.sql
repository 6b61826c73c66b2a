SELECT strftime(committed_at::TIMESTAMP, '%Y-W%W') AS week, count(*) AS count
FROM commits
GROUP BY ALL
