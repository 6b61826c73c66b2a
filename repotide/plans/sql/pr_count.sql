SELECT count(*) AS pr_count FROM pull_requests
