SELECT name AS author, count FROM $report_contributors WHERE section = 'commits'
