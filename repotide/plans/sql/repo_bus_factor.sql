SELECT repo, sum(n)::BIGINT AS commit_count, count(*) AS author_count,
  min(place) FILTER (2 * so_far >= everything) AS bus_factor,
  arg_min(author, place) AS top_author, max(n) / sum(n) AS top_share
FROM (
  SELECT repo, author, count(*) AS n, row_number() OVER w AS place, sum(count(*)) OVER w AS so_far,
    sum(count(*)) OVER (PARTITION BY repo) AS everything
  FROM $human_commits
  GROUP BY repo, author
  WINDOW w AS (PARTITION BY repo ORDER BY count(*) DESC, author)
)
GROUP BY repo
