SELECT repo, number AS pr_number, first_review_at AS submitted_at FROM $pr_first_review_turnaround
