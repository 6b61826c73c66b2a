-- Every record of every good page, with the pattern that readable time text must match.
SELECT source, response_id, run_at, repo, pr_number, unnest(records) AS record,
  generate_subscripts(records, 1)::INTEGER AS position,
  '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)' AS time_pattern
FROM $responses
