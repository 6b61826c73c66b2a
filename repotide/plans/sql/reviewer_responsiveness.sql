SELECT reviewer, count(*) AS prs_reviewed, count(*) FILTER (place = 1) AS times_first,
  count(*) FILTER (approved) AS prs_approved, median(response) / 3600 AS median_response_hours
FROM (
  SELECT reviewer, min(seconds) AS response, bool_or(state = 'APPROVED') AS approved,
    rank() OVER (PARTITION BY repo, number ORDER BY min(seconds)) AS place
  FROM $qualified
  WHERE submitted_at IS NOT NULL
  GROUP BY repo, number, reviewer
)
GROUP BY reviewer
