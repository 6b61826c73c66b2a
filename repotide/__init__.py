"""Engineering metrics for many code repositories, on Apache Spark.

Saved API responses are parsed (`sources`), merged into four stored tables (`jobs`) and turned into
reports and analyses (`operators`, `graph`, `models`, `streaming`). `plans` contains predefined
queries that need only a Spark session and a directory of tables.
"""
