-- Every saved response, with its records as a list of JSON values if it is a good page.
SELECT *, org || '/' || repo_name AS repo,
  CASE WHEN status = 200 AND json_valid(body) THEN
    CASE WHEN json_type(body) = 'ARRAY' THEN from_json(body, '["JSON"]') END
  END AS records
FROM (
  SELECT 'pull_pages' AS source, * FROM pull_pages
  UNION ALL BY NAME SELECT 'review_pages' AS source, * FROM review_pages
  UNION ALL BY NAME SELECT 'commit_pages' AS source, * FROM commit_pages
  UNION ALL BY NAME SELECT 'code_frequency_pages' AS source, * FROM code_frequency_pages
)
