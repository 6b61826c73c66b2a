-- Every readable time text of the older store, with its instant.
SELECT DISTINCT text, try_cast(text AS TIMESTAMPTZ) AS instant
FROM (
  SELECT unnest([created_at, merged_at]) AS text FROM old_pull_requests
  UNION ALL SELECT submitted_at FROM old_reviews
)
WHERE regexp_full_match(
  text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
)
