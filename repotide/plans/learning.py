"""Queries that train models on historical data and run inference."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from repotide.models import bots, forecast, outcomes, recommender, rhythms
from repotide.plans.inputs import open_input_tables
from repotide.sources.scratch import new_scratch_path

# Default cutoffs: models train on earlier data and predict from the cutoff onward.
SPLIT_AT = datetime(2025, 7, 1, tzinfo=UTC)
FORECAST_ORIGIN = datetime(2025, 11, 3, tzinfo=UTC)


def predict_merge(
    spark: SparkSession, folder: str, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Predict the merge probability of each newly opened pull request."""
    prs = open_input_tables(spark, folder).pull_requests
    return outcomes.predict_merge(prs, new_scratch_path(spark, "merge-model"), split_at)


def predict_lead_time(
    spark: SparkSession, folder: str, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Predict the lead time of each newly opened pull request."""
    prs = open_input_tables(spark, folder).pull_requests
    return outcomes.predict_lead_time(
        prs, new_scratch_path(spark, "lead-time-model"), split_at
    )


def recommend_reviewers(
    spark: SparkSession, folder: str, split_at: datetime = SPLIT_AT
) -> DataFrame:
    """Recommend up to three reviewers for each new pull request."""
    tables = open_input_tables(spark, folder)
    return recommender.recommend_reviewers(
        tables.pull_requests, tables.reviews, split_at
    )


def forecast_weekly_commits(
    spark: SparkSession, folder: str, origin: datetime = FORECAST_ORIGIN
) -> DataFrame:
    """Return forecast and actual commit counts per repo over a four-week horizon."""
    return forecast.forecast_weekly_commits(
        open_input_tables(spark, folder).commits, origin
    )


def cluster_work_rhythms(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster commit authors by their working hours."""
    commits = open_input_tables(spark, folder).commits
    return rhythms.cluster_work_rhythms(
        commits, new_scratch_path(spark, "work-rhythms")
    )


def detect_untagged_bots(spark: SparkSession, folder: str) -> DataFrame:
    """Score each reviewer for bot-like activity, regardless of account name."""
    tables = open_input_tables(spark, folder)
    return bots.detect_untagged_bots(tables.pull_requests, tables.reviews)
