"""Standalone queries for the individual metrics used in reports."""

from pyspark.sql import DataFrame, SparkSession

from repotide.operators import (
    churn,
    heatmaps,
    lead_time,
    normalize,
    rankings,
    turnaround,
    volume,
)
from repotide.plans.inputs import open_input_landing, open_input_tables

VIEWER_ZONES = ("Asia/Tokyo", "Asia/Kolkata", "America/New_York")


def pr_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count all pull requests, merged or not."""
    return volume.pr_count(open_input_tables(spark, folder).pull_requests)


def commit_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count all commits."""
    return volume.commit_count(open_input_tables(spark, folder).commits)


def weekly_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly commit counts, oldest first."""
    return volume.weekly_commits(open_input_tables(spark, folder).commits)


def latest_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Return commit counts for the latest three weeks with commits."""
    return volume.latest_weeks(open_input_tables(spark, folder).commits)


def recent_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return pull requests created since the latest finished run's 90-day lookback cutoff."""
    prs = open_input_tables(spark, folder).pull_requests
    run = open_input_landing(spark, folder).latest_run()
    return normalize.recent_pull_requests(prs, run.at) if run else prs.limit(0)


def recent_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Return commits dated since the latest finished run's 90-day lookback cutoff."""
    commits = open_input_tables(spark, folder).commits
    run = open_input_landing(spark, folder).latest_run()
    return normalize.recent_commits(commits, run.at) if run else commits.limit(0)


def pr_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lead time and bucket of each merged pull request."""
    return lead_time.pr_lead_times(open_input_tables(spark, folder).pull_requests)


def avg_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean time from creation to merge, in hours."""
    return lead_time.avg_lead_time(open_input_tables(spark, folder).pull_requests)


def lead_time_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count merged pull requests per lead-time bucket."""
    return lead_time.lead_time_distribution(
        open_input_tables(spark, folder).pull_requests
    )


def human_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return all non-bot reviews."""
    return turnaround.human_reviews(open_input_tables(spark, folder).reviews)


def reviews_for_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviews with a matching pull request in the store."""
    tables = open_input_tables(spark, folder)
    return normalize.reviews_for_pull_requests(tables.reviews, tables.pull_requests)


def with_review_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return pull requests with `review_count` recomputed from the stored reviews."""
    tables = open_input_tables(spark, folder)
    return normalize.with_review_count(tables.pull_requests, tables.reviews)


def qualifying_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reviews that count toward turnaround."""
    tables = open_input_tables(spark, folder)
    return turnaround.qualifying_reviews(tables.reviews, tables.pull_requests)


def first_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp of each pull request's first qualifying review."""
    tables = open_input_tables(spark, folder)
    return turnaround.first_review(tables.reviews, tables.pull_requests)


def pr_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pull request's time to first qualifying review, where known."""
    tables = open_input_tables(spark, folder)
    return turnaround.pr_turnaround(tables.pull_requests, tables.reviews)


def turnaround_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean time to first qualifying review per repo, in hours."""
    tables = open_input_tables(spark, folder)
    return turnaround.turnaround_by_repo(tables.pull_requests, tables.reviews)


def turnaround_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unweighted mean of per-repo turnaround."""
    tables = open_input_tables(spark, folder)
    return turnaround.turnaround_overall(tables.pull_requests, tables.reviews)


def code_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Sum lines added and deleted per week across all repos."""
    return churn.code_churn(open_input_tables(spark, folder).weekly_code_stats)


def ordered_weekly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repo's weekly line counts in chronological order."""
    return churn.ordered_weekly_stats(
        open_input_tables(spark, folder).weekly_code_stats
    )


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all reviewers by review row count and include their deduplicated counts."""
    return rankings.reviewer_activity(open_input_tables(spark, folder).reviews)


def top_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 reviewers by review row count, including bots."""
    return rankings.top_reviewers(open_input_tables(spark, folder).reviews)


def top_human_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 reviewers by review row count, excluding bots."""
    return rankings.top_human_reviewers(open_input_tables(spark, folder).reviews)


def top_commit_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 author names by commit count."""
    return rankings.top_commit_authors(open_input_tables(spark, folder).commits)


def top_pr_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 author logins by pull request count."""
    return rankings.top_pr_authors(open_input_tables(spark, folder).pull_requests)


def reviewer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 reviewers with each one's share of their combined review row count."""
    return rankings.reviewer_share(open_input_tables(spark, folder).reviews)


def commit_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Count commits by UTC weekday and hour, omitting empty cells."""
    return heatmaps.commit_heatmap(open_input_tables(spark, folder).commits)


def heatmap_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return all 168 UTC heatmap cells with their tooltips."""
    return heatmaps.heatmap_grid(open_input_tables(spark, folder).commits)


def heatmap_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Return all 168 UTC heatmap cells with their colour intensity."""
    return heatmaps.heatmap_intensity(open_input_tables(spark, folder).commits)


def heatmap_grid_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full heatmap in the Tokyo, Kolkata and New York time zones."""
    return heatmaps.heatmap_grid_local_time(
        open_input_tables(spark, folder).commits, VIEWER_ZONES
    )
