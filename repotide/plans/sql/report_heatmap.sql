SELECT * FROM $commit_heatmap
