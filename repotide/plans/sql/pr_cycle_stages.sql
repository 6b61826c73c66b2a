SELECT repo, number, min(seconds) AS pickup_seconds,
  max(seconds) FILTER (state = 'APPROVED') - min(seconds) AS review_seconds,
  lead_seconds - max(seconds) FILTER (state = 'APPROVED') AS merge_wait_seconds,
  lead_seconds,
  count(*) FILTER (state = 'CHANGES_REQUESTED') AS change_requests,
  count(DISTINCT reviewer) AS reviewer_count
FROM $pr_lead_times
LEFT JOIN (SELECT * FROM $qualified WHERE submitted_at <= merged_at) USING (repo, number)
GROUP BY repo, number, lead_seconds
