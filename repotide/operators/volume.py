"""Activity volume metrics: totals and weekly commit counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.arithmetic import row_count
from repotide.functions.times import week_label, year_week
from repotide.operators.combine import sum_by_keys
from repotide.operators.lead_time import lead_seconds


def pr_count(prs: DataFrame) -> DataFrame:
    """Count all pull requests, merged or not."""
    return prs.agg(F.count("*").alias("pr_count"))


def commit_count(commits: DataFrame) -> DataFrame:
    """Count all commits."""
    return commits.agg(F.count("*").alias("commit_count"))


def commits_per_week(commits: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Return an unsorted commit `count` per non-empty `week`, weighted by `weight_col` if set."""
    counts = commits.groupBy(year_week("committed_at").alias("week")).agg(
        row_count(weight_col)
    )
    return counts.withColumn("week", week_label("week"))


def weekly_commits(commits: DataFrame) -> DataFrame:
    """Return weekly commit counts, oldest first."""
    return commits_per_week(commits).orderBy("week")


def latest_weeks(
    commits: DataFrame, k: int = 3, weight_col: str | None = None
) -> DataFrame:
    """Return commit counts for the latest `k` weeks with commits, oldest first."""
    return (
        commits_per_week(commits, weight_col)
        .orderBy(F.desc("week"))
        .limit(k)
        .orderBy("week")
    )


def count_increments(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
    """Select `keys` and a literal 1 as `count_col`, for aggregation with `sum_by_keys`."""
    return df.select(*keys, F.lit(1).alias(count_col))


def pull_request_increments(prs: DataFrame, *keys: str) -> DataFrame:
    """Return each pull request's contribution to `pr_count`, `merged_count` and `lead_seconds`."""
    return prs.select(
        *keys,
        F.lit(1).alias("pr_count"),
        F.isnotnull("merged_at").cast("int").alias("merged_count"),
        F.coalesce(lead_seconds(), F.lit(0)).alias("lead_seconds"),
    )


def store_totals(
    prs: DataFrame, commits: DataFrame, reviews: DataFrame, stats: DataFrame
) -> DataFrame:
    """Compute per-repo row counts and sums for all four tables, for validating a load."""
    return sum_by_keys(
        ["repo"],
        prs.groupBy("repo").agg(
            F.count("*").alias("pr_count"),
            F.count("merged_at").alias("merged_count"),
            F.sum("review_count").alias("review_count_sum"),
        ),
        count_increments(commits, "commit_count", "repo"),
        count_increments(reviews, "review_rows", "repo"),
        stats.select("repo", F.lit(1).alias("week_rows"), "additions", "deletions"),
    )
