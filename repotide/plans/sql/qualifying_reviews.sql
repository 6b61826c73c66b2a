SELECT * EXCLUDE (verdict) FROM $review_qualification WHERE verdict = 'qualifying'
