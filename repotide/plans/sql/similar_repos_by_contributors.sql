WITH teams AS (
  SELECT repo, author, count(*) OVER (PARTITION BY repo) AS size
  FROM $human_commits GROUP BY repo, author QUALIFY size >= 3
)
SELECT a.repo AS repo_a, b.repo AS repo_b, count(*) AS shared_authors,
  count(*) / (a.size + b.size - count(*)) AS similarity
FROM teams a JOIN teams b ON a.author = b.author AND a.repo < b.repo
GROUP BY a.repo, b.repo, a.size, b.size
HAVING similarity >= 0.25
