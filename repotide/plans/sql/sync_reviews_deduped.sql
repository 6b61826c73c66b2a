SELECT DISTINCT * FROM $sync_reviews
