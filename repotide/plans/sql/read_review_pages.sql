SELECT * EXCLUDE (reason) FROM $review_records WHERE reason IS NULL
