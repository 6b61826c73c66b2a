SELECT DISTINCT repo, number, author, reviewer
FROM $qualified
WHERE author NOT IN ('', 'unknown') AND reviewer NOT IN ('', 'unknown')
  AND NOT contains(lower(author), '[bot]')
