"""Compute the seven reports for all owners at once, scoping each to that `owner`'s data.

Windows cover only an owner's weeks, buckets or top names. An owner can have a very large number
of repos, so those use distributed row numbering.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.durations import bucket_index, bucket_label
from repotide.functions.names import NO_AUTHOR, UNKNOWN_REVIEWER, repo_owner
from repotide.functions.times import date_label, week_label, year_week
from repotide.operators import (
    heatmaps,
    lead_time,
    rankings,
    reports,
    turnaround,
    volume,
)
from repotide.operators.combine import sum_by_keys, join_summary, union_by_name
from repotide.operators.ordering import number_rows, top_per_group

_NAME_KEY = ("owner", "section", "name")


def _with_owner(df: DataFrame) -> DataFrame:
    return df.withColumn("owner", repo_owner("repo"))


def _position(order_by: str) -> Column:
    return F.row_number().over(Window.partitionBy("owner").orderBy(order_by))


def _top_names(counts_by_name: DataFrame, k: int) -> DataFrame:
    counts = counts_by_name.withColumnRenamed("name", "label")
    return top_per_group(counts, ["owner", "section"], [F.desc("count"), "label"], k)


def distinct_owners(*dfs: DataFrame) -> DataFrame:
    """Return the distinct owners across all input DataFrames."""
    return union_by_name(*(_with_owner(df).select("owner") for df in dfs)).distinct()


def name_counts(commits: DataFrame, prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count contributions by `owner`, `section` and `name`; three reports share this result."""
    contributions = _with_owner(rankings.contributions(commits, prs, reviews))
    return sum_by_keys(
        _NAME_KEY, volume.count_increments(contributions, "count", *_NAME_KEY)
    )


def summary(
    prs: DataFrame, counts_by_name: DataFrame, other_owners: DataFrame
) -> DataFrame:
    """Return one summary row for each owner present in any input."""
    commit_count = F.when(F.col("section") == "commits", F.col("count"))
    totals = sum_by_keys(
        ["owner"],
        volume.pull_request_increments(_with_owner(prs), "owner"),
        counts_by_name.select("owner", commit_count.alias("commit_count")),
        other_owners,
    )
    avg_lead_hours = reports.mean_lead_hours()
    return totals.withColumns(
        {"position": F.lit(1), "avg_lead_time_hours": avg_lead_hours}
    )


def timeseries(commits: DataFrame, counts_by_name: DataFrame) -> DataFrame:
    weekly_counts = (
        _with_owner(commits)
        .groupBy("owner", year_week("committed_at").alias("week"))
        .count()
    )
    reviewers = counts_by_name.filter(F.col("section") == "reviews").withColumns(
        {
            "section": F.lit("reviewer_activity"),
            "name": F.coalesce("name", F.lit(UNKNOWN_REVIEWER)),
        }
    )
    series_cols = {
        "section": F.lit("weekly_commits"),
        "position": _position("week"),
        "label": week_label("week"),
    }
    top_reviewers = _top_names(
        sum_by_keys(_NAME_KEY, reviewers), rankings.TOP_REVIEWERS
    )
    return union_by_name(weekly_counts.withColumns(series_cols), top_reviewers)


def heatmap(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    return reports.with_cell_position(
        heatmaps.commit_heatmap(_with_owner(commits), tz, by=["owner"])
    )


def pr_distribution(prs: DataFrame) -> DataFrame:
    index = bucket_index("lead_seconds").alias("index")
    counts = _with_owner(lead_time.merged(prs)).groupBy("owner", index).count()
    return counts.withColumns(
        {"bucket": bucket_label("index"), "position": _position("index")}
    )


def review_turnaround(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    by_repo = number_rows(
        _with_owner(turnaround.turnaround_by_repo(prs, reviews)), ["owner", "repo"]
    )
    by_owner = by_repo.groupBy("owner").agg(
        F.min("position").alias("first"),
        turnaround.mean_of_rounded_hours().alias("overall"),
    )
    return join_summary(by_repo, by_owner, ["owner"]).withColumn(
        "position", F.col("position") - F.col("first") + 1
    )


def code_churn(stats: DataFrame) -> DataFrame:
    line_counts = _with_owner(stats).select(
        "owner", "week_ts", "additions", "deletions"
    )
    return sum_by_keys(["owner", "week_ts"], line_counts).withColumns(
        {"week": date_label("week_ts"), "position": _position("week_ts")}
    )


def contributors(counts_by_name: DataFrame) -> DataFrame:
    section, name = F.col("section"), F.col("name")
    authors = counts_by_name.filter(
        (section == "commits") | ((section == "prs") & (name != NO_AUTHOR))
    )
    reviewers = counts_by_name.filter(section == "reviews").withColumn("reviewer", name)
    human_reviewers = turnaround.human_reviews(reviewers).drop("reviewer")
    return _top_names(
        union_by_name(authors, human_reviewers), rankings.TOP_CONTRIBUTORS
    )
