"""Queries for repo comparisons and trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.operators import (
    churn,
    heatmaps,
    lead_time,
    normalize,
    provenance,
    rankings,
    repos,
    rolling,
    similarity,
)
from repotide.plans.inputs import open_input_landing, open_input_tables
from repotide.sources.pages import read_commits


def repo_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key metrics from all reports for each repo."""
    tables = open_input_tables(spark, folder)
    return repos.repo_scorecard(
        tables.pull_requests, tables.commits, tables.reviews, tables.weekly_code_stats
    )


def repo_top_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repo's top 20 contributors by commits, pull requests and reviews, with shares."""
    tables = open_input_tables(spark, folder)
    return rankings.repo_top_contributors(
        tables.commits, tables.pull_requests, tables.reviews
    )


def repo_weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled weekly activity series per repo, with a four-week commit trend."""
    tables = open_input_tables(spark, folder)
    return repos.repo_weekly_activity(
        tables.pull_requests, tables.commits, tables.reviews
    )


def owner_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up activity by owner and month, with subtotals and a grand total."""
    tables = open_input_tables(spark, folder)
    return repos.owner_monthly_rollup(tables.pull_requests, tables.commits)


def repo_heatmap_grids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repo's full commit heatmap, normalized to its peak hour."""
    return heatmaps.repo_heatmap_grids(open_input_tables(spark, folder).commits)


def repo_period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each repo's last 30 days with the previous 30, ranked by increase in commits."""
    tables = open_input_tables(spark, folder)
    return repos.repo_period_comparison(tables.pull_requests, tables.commits)


def recent_activity_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize repo activity in the latest finished run's 30- and 90-day lookback windows."""
    tables = open_input_tables(spark, folder)
    run = open_input_landing(spark, folder).latest_run()
    return repos.recent_activity_by_repo(
        tables.pull_requests,
        tables.commits,
        tables.reviews,
        as_of=run.at if run else None,
    )


def repo_bus_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum number of authors who account for half of each repo's commits."""
    return repos.repo_bus_factor(open_input_tables(spark, folder).commits)


def codebase_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative and peak codebase size per repo."""
    return churn.codebase_growth(open_input_tables(spark, folder).weekly_code_stats)


def churn_per_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repo's weekly churn with the commit count for the same week."""
    tables = open_input_tables(spark, folder)
    return churn.churn_per_commit(tables.weekly_code_stats, tables.commits)


def churn_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find weeks with ten times a repo's baseline churn, for example from bulk imports."""
    return churn.churn_spikes(open_input_tables(spark, folder).weekly_code_stats)


def lead_time_profile_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact lead-time percentiles and bucket counts per repo."""
    return lead_time.lead_time_profile_by_repo(
        open_input_tables(spark, folder).pull_requests
    )


def rolling_lead_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each repo's mean and median lead time over a rolling 30-day window."""
    return rolling.rolling_lead_time_trend(
        open_input_tables(spark, folder).pull_requests
    )


def merge_progress_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each repo's merge rate within n days, over all pull requests including unmerged."""
    return lead_time.merge_progress_curve(
        open_input_tables(spark, folder).pull_requests
    )


def lookback_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Measure slow merges missed by a 30- or 90-day lookback and the resulting lead-time bias."""
    return lead_time.lookback_blind_spots(
        open_input_tables(spark, folder).pull_requests
    )


def similar_repos_by_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of repos with high contributor overlap."""
    return similarity.similar_repos_by_contributors(
        open_input_tables(spark, folder).commits
    )


def fork_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group forks and mirrors by their shared commits."""
    checked_commits = normalize.check_commits(
        read_commits(open_input_landing(spark, folder))
    )
    commits_with_sha = checked_commits.filter(F.isnotnull("sha"))
    return provenance.fork_families(
        commits_with_sha, open_input_tables(spark, folder).commits
    )
