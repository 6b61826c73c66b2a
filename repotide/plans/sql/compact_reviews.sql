SELECT repo, sum(n)::BIGINT AS rows_before, count(*) AS rows_after,
  count(*) FILTER (n > 1) AS repeated_reviews, max(n) AS max_copies, sum(n) / count(*) AS inflation
FROM (SELECT *, count(*) AS n FROM reviews GROUP BY ALL)
GROUP BY repo
