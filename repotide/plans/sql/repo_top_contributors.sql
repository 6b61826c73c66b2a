SELECT *, count / sum(count) OVER (PARTITION BY repo, section) AS share
FROM (
  SELECT repo, section,
    (row_number() OVER (PARTITION BY repo, section ORDER BY count(*) DESC, name))::INTEGER
      AS position,
    name, count(*) AS count
  FROM $contributions
  GROUP BY repo, section, name
  QUALIFY position <= 20
)
