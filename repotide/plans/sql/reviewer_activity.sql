SELECT reviewer, row_number() OVER (ORDER BY count(*) DESC, reviewer) AS position,
  count(*) AS count, count(DISTINCT (repo, pr_number, submitted_at, state)) AS distinct_count
FROM reviews
GROUP BY reviewer
