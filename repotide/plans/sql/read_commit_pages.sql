SELECT * EXCLUDE (email, login, reason) FROM $commit_records WHERE reason IS NULL
