-- Every pull request with the time of its first dated qualifying review.
SELECT * FROM pull_requests
LEFT JOIN (
  SELECT repo, number, min(submitted_at) AS answered_at FROM $qualified GROUP BY ALL
) USING (repo, number)
