SELECT name AS reviewer, count FROM $report_contributors WHERE section = 'reviews'
