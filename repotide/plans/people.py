"""Queries on contributors and the review network."""

from pyspark.sql import DataFrame, SparkSession

from repotide.operators import network, normalize, people, provenance, sketches
from repotide.plans.inputs import open_input_landing, open_input_tables
from repotide.sources.pages import read_commits


def contributor_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize pull requests, reviews, repos and active period per login."""
    tables = open_input_tables(spark, folder)
    return people.contributor_profiles(tables.pull_requests, tables.reviews)


def contributor_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for monthly cohorts of new commit authors, per owner."""
    return people.contributor_retention_cohorts(
        open_input_tables(spark, folder).commits
    )


def newcomer_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Compare metrics for contributors' first and subsequent pull requests in each repo."""
    tables = open_input_tables(spark, folder)
    return people.newcomer_experience(tables.pull_requests, tables.reviews)


def commit_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each author's active days, longest streak and longest gap."""
    return people.commit_streaks(open_input_tables(spark, folder).commits)


def bot_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each month's activity that comes from bots."""
    tables = open_input_tables(spark, folder)
    return people.bot_share_monthly(
        tables.pull_requests, tables.commits, tables.reviews
    )


def contributor_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve commit author identities by linking names, emails and logins."""
    checked_commits = normalize.check_commits(
        read_commits(open_input_landing(spark, folder))
    )
    return provenance.contributor_identities(normalize.filter_valid(checked_commits))


def approx_active_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct commit authors over trailing 1-, 30- and 90-day windows."""
    return sketches.approx_active_contributors(open_input_tables(spark, folder).commits)


def approx_dominant_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: accounts with at least 0.5% of all commits, pull requests or reviews."""
    tables = open_input_tables(spark, folder)
    return sketches.approx_dominant_contributors(
        tables.commits, tables.pull_requests, tables.reviews
    )


def review_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return reviewer-author pairs with dependence and reciprocity metrics."""
    tables = open_input_tables(spark, folder)
    return network.review_pairs(tables.pull_requests, tables.reviews)


def reviewer_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank contributors by PageRank, giving more weight to reviews of influential authors."""
    tables = open_input_tables(spark, folder)
    return network.reviewer_influence_rank(tables.pull_requests, tables.reviews)


def review_network_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute review network k-cores to distinguish maintainers from occasional contributors."""
    tables = open_input_tables(spark, folder)
    return network.review_network_cores(tables.pull_requests, tables.reviews)


def review_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of contributors who mostly review each other's work."""
    tables = open_input_tables(spark, folder)
    return network.review_communities(tables.pull_requests, tables.reviews)
