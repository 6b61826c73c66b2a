WITH activity AS (
  SELECT split_part(repo, '/', 1) AS owner, author,
    date_trunc('month', committed_at)::DATE AS month,
    min(month) OVER (PARTITION BY owner, author) AS first_month
  FROM $human_commits
)
SELECT owner, strftime(first_month, '%Y-%m') AS cohort,
  date_diff('month', first_month, month)::INTEGER AS months_since,
  count(DISTINCT author) AS active_authors, cohort_size, active_authors / cohort_size AS retention
FROM activity
JOIN (
  SELECT owner, first_month, count(DISTINCT author) AS cohort_size FROM activity GROUP BY ALL
) USING (owner, first_month)
GROUP BY owner, first_month, month, cohort_size
