"""Queries that parse raw API responses (JSON or Parquet) into typed records with lineage."""

from pyspark.sql import DataFrame, SparkSession

from repotide.operators import normalize
from repotide.plans.inputs import open_input_landing
from repotide.sources import pages


def read_pull_request_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read pull request records from all valid pages, with a completeness flag."""
    return normalize.normalize_pull_requests(
        pages.read_pull_requests(open_input_landing(spark, folder))
    )


def read_review_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read review records that have no explicit nulls, applying defaults for missing fields."""
    return normalize.normalize_reviews(
        pages.read_reviews(open_input_landing(spark, folder))
    )


def read_commit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read commit records that have a SHA, an author name and a parseable date."""
    return normalize.normalize_commits(
        pages.read_commits(open_input_landing(spark, folder))
    )


def read_code_frequency_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read weekly line counts from all responses whose statistics were ready."""
    return normalize.normalize_code_frequency(
        pages.read_code_frequency(open_input_landing(spark, folder))
    )
