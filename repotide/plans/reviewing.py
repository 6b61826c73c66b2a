"""Queries on the review process and pull request outcomes."""

from pyspark.sql import DataFrame, SparkSession

from repotide.operators import endings, review_flow, sketches, turnaround
from repotide.plans.inputs import open_input_landing, open_input_tables
from repotide.schemas import CLOSURES


def review_qualification(spark: SparkSession, folder: str) -> DataFrame:
    """Label each review as qualifying for turnaround or with its exclusion reason."""
    tables = open_input_tables(spark, folder)
    return turnaround.review_qualification(tables.reviews, tables.pull_requests)


def pr_first_review_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Return first review time and turnaround for each pull request with a qualifying review."""
    tables = open_input_tables(spark, folder)
    return turnaround.pr_first_review_turnaround(tables.pull_requests, tables.reviews)


def pr_cycle_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Split each lead time into three stages: awaiting review, in review and awaiting merge."""
    tables = open_input_tables(spark, folder)
    return review_flow.pr_cycle_stages(tables.pull_requests, tables.reviews)


def review_coverage_at_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Count each repo's merges with approval, with changes requested and without review."""
    tables = open_input_tables(spark, folder)
    return review_flow.review_coverage_at_merge(tables.pull_requests, tables.reviews)


def review_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count pull requests awaiting a first review per repo at the start of each day."""
    tables = open_input_tables(spark, folder)
    return review_flow.review_backlog_daily(tables.pull_requests, tables.reviews)


def stale_unmerged_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """List unmerged pull requests the latest run no longer refreshes, with their last review."""
    tables = open_input_tables(spark, folder)
    run = open_input_landing(spark, folder).latest_run()
    return review_flow.stale_unmerged_pull_requests(
        tables.pull_requests, tables.reviews, run
    )


def pull_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pull request's outcome (merged, abandoned or open) and reopen count."""
    tables = open_input_tables(spark, folder)
    return endings.pull_request_outcomes(tables.pull_requests, tables.read(CLOSURES))


def abandoned_work_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize pull requests closed without merging, and their reviews, per repo."""
    tables = open_input_tables(spark, folder)
    closures = tables.read(CLOSURES)
    return endings.abandoned_work_by_repo(
        tables.pull_requests, closures, tables.reviews
    )


def open_pull_requests_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Count open pull requests per repo and week to show where the backlog is growing."""
    tables = open_input_tables(spark, folder)
    return endings.open_pull_requests_weekly(
        tables.pull_requests, tables.read(CLOSURES)
    )


def reviewer_responsiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each reviewer's pull request count, response time and first-responder frequency."""
    tables = open_input_tables(spark, folder)
    return review_flow.reviewer_responsiveness(tables.pull_requests, tables.reviews)


def approx_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate lead-time and turnaround percentiles across all repos, by month and overall."""
    tables = open_input_tables(spark, folder)
    return sketches.approx_duration_percentiles(tables.pull_requests, tables.reviews)
