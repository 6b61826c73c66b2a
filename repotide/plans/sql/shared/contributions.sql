SELECT repo, 'commits' AS section, author AS name FROM commits
UNION ALL SELECT repo, 'prs', author FROM pull_requests WHERE author <> ''
UNION ALL SELECT repo, 'reviews', reviewer FROM $human_reviews
