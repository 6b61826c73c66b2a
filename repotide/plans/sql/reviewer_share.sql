SELECT *, count / sum(count) OVER () AS share FROM $top_reviewers
