WITH links AS $review_links
SELECT author, reviewer, count(*) AS pr_count, count(DISTINCT repo) AS repo_count,
  count(*) / (SELECT count(DISTINCT (o.repo, o.number)) FROM links o WHERE o.author = l.author)
    AS dependence,
  (SELECT count(*) FROM links o WHERE o.author = l.reviewer AND o.reviewer = l.author)
    AS reverse_pr_count
FROM links l
GROUP BY author, reviewer
