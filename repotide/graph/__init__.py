"""Graph algorithms on edge DataFrames with `src` and `dst` columns.

Each iteration uses a few joins and partial aggregations, so a node's neighbours are never collected
in one place. Each iteration's result is written to the shared checkpoint directory.
"""
