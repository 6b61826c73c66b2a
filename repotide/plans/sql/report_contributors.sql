SELECT section,
  (row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, name))::INTEGER AS position,
  name, count(*) AS count
FROM $contributions
GROUP BY section, name
QUALIFY position <= 20
