"""Predefined queries, each taking a Spark session and a directory of input tables.

The input directory is a store or an export with one `<table>.parquet` per table, and is never
modified. Query output, such as an updated store, a report or a model, is written to a new directory
under the session's `spark.checkpoint.dir`. To set the output path, call the job or view directly.
"""
