"""Input helpers for the predefined queries, which may receive an unconfigured Spark session."""

from pyspark.sql import SparkSession

from repotide.session import enable_skew_join_optimization
from repotide.sources.landing import Landing
from repotide.sources.store import Snapshot, open_tables


def open_input_tables(spark: SparkSession, folder: str) -> Snapshot:
    enable_skew_join_optimization(spark)
    return open_tables(spark, folder)


def open_input_landing(spark: SparkSession, folder: str) -> Landing:
    enable_skew_join_optimization(spark)
    return Landing(spark, folder)
