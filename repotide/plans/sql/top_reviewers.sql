SELECT reviewer, count FROM $reviewer_activity WHERE position <= 10
