-- The lists hold the buckets in order, and the hours at which each gives way to the next.
SELECT repo, number, lead_seconds, lead_seconds / 3600 AS lead_hours,
  ['0-4h', '4-12h', '12-24h', '1-3d', '3-7d', '7d+'][
    1 + len([hours FOR hours IN [4, 12, 24, 72, 168] IF lead_seconds >= hours * 3600])
  ] AS bucket
FROM (SELECT *, (epoch(merged_at) - epoch(created_at))::BIGINT AS lead_seconds FROM pull_requests)
WHERE merged_at IS NOT NULL
