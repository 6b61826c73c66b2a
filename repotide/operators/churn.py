"""Code churn metrics (lines added and deleted). Weeks use the source `week_ts`, never realigned.

The table has one row per repo and week, so a window partitioned by repo is bounded by the number
of weeks, regardless of repo activity.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.arithmetic import floor_div, median_of_sorted
from repotide.functions.times import FIRST_SUNDAY, WEEK, date_label
from repotide.operators.combine import sum_by_keys, disable_broadcast
from repotide.operators.ordering import number_rows

_WEEK_KEY = ["repo", "week_ts"]
_TIME_ORDER = ["week_ts", "repo"]


def _churn() -> Column:
    return (F.col("additions") + F.col("deletions")).alias("churn")


def code_churn(stats: DataFrame) -> DataFrame:
    """Sum lines over repos per `week_ts`, numbered by time. Same-day week starts stay separate."""
    weekly_totals = sum_by_keys(
        ["week_ts"], stats.select("week_ts", "additions", "deletions")
    )
    return number_rows(weekly_totals, ["week_ts"]).select(
        F.col("position").cast("int"),
        date_label("week_ts").alias("week"),
        "additions",
        "deletions",
    )


def ordered_weekly_stats(stats: DataFrame) -> DataFrame:
    """Return the weekly stats sorted by week, then by repo."""
    return stats.select(*_TIME_ORDER, "additions", "deletions").orderBy(*_TIME_ORDER)


def export_ordered_weekly_stats(stats: DataFrame, path: str) -> DataFrame:
    """Write sorted weekly stats to Parquet files named in sort order, and return numbered rows."""
    return number_rows(
        stats.select(*_TIME_ORDER, "additions", "deletions"), _TIME_ORDER, path
    )


def codebase_growth(stats: DataFrame) -> DataFrame:
    """Return each repo's net lines per week, their running total, and its running maximum."""
    running_window = (
        Window.partitionBy("repo")
        .orderBy("week_ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        stats.select(
            *_WEEK_KEY, (F.col("additions") - F.col("deletions")).alias("net_lines")
        )
        .withColumn("total_lines", F.sum("net_lines").over(running_window))
        .withColumn("peak_lines", F.max("total_lines").over(running_window))
    )


def churn_spikes(
    stats: DataFrame, baseline_weeks: int = 8, factor: float = 10
) -> DataFrame:
    """Find weeks with churn >= `factor` times the median of the prior `baseline_weeks` active weeks."""
    baseline_window = (
        Window.partitionBy("repo").orderBy("week_ts").rowsBetween(-baseline_weeks, -1)
    )
    return (
        stats.select(*_WEEK_KEY, _churn())
        .filter(F.col("churn") > 0)
        .withColumn(
            "recent", F.sort_array(F.collect_list("churn").over(baseline_window))
        )
        .filter(F.size("recent") == baseline_weeks)
        .select(*_WEEK_KEY, "churn", median_of_sorted("recent").alias("baseline"))
        .filter(F.col("churn") >= factor * F.col("baseline"))
        .withColumn("ratio", F.col("churn") / F.col("baseline"))
    )


def churn_per_commit(stats: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each stored week's churn with commit metrics for the seven days from its start.

    Timestamps are binned into seven-day slots starting on Sunday. A commit falls in one slot and a
    week overlaps at most two, which turns the range join into an equi-join on repo and slot.
    """

    def to_slot(epoch_seconds: Column) -> Column:
        return floor_div(epoch_seconds - FIRST_SUNDAY, WEEK)

    week_start = F.col("week_ts")
    commit_ts = F.col("second")
    slots = F.sequence(to_slot(week_start), to_slot(week_start + WEEK - 1))
    week_slots = stats.select(*_WEEK_KEY, F.explode(slots).alias("slot"))
    per_author = (
        commits.select("repo", "author", F.unix_seconds("committed_at").alias("second"))
        .withColumn("slot", to_slot(commit_ts))
        .join(disable_broadcast(week_slots), ["repo", "slot"])
        .filter((commit_ts >= week_start) & (commit_ts < week_start + WEEK))
        .groupBy(*_WEEK_KEY, "author")
        .agg(F.count("*").alias("commit_count"))
        .select(*_WEEK_KEY, "commit_count", F.lit(1).alias("commit_authors"))
    )
    return sum_by_keys(
        _WEEK_KEY, stats.select(*_WEEK_KEY, _churn()), per_author
    ).withColumn("churn_per_commit", F.try_divide("churn", "commit_count"))
