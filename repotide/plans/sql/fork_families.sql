WITH RECURSIVE holdings AS (
  SELECT * FROM (
    SELECT repo, sha FROM commits UNION SELECT repo, sha FROM $commit_records WHERE sha IS NOT NULL
  )
), links AS (
  SELECT DISTINCT a.repo, b.repo AS other FROM holdings a JOIN holdings b USING (sha)
), reached AS (
  SELECT * FROM links
  UNION
  SELECT reached.repo, links.other FROM reached JOIN links ON links.repo = reached.other
), members AS (
  SELECT repo, min(other) AS family FROM reached GROUP BY repo
)
SELECT repo, family, family_repos, family_commits
FROM members
JOIN (
  SELECT family, count(DISTINCT repo) AS family_repos, count(DISTINCT sha) AS family_commits
  FROM members JOIN holdings USING (repo) GROUP BY family
) USING (family)
