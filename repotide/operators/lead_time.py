"""Pull request lead time metrics, from creation to merge. Negative lead times are preserved."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.arithmetic import ceil_div
from repotide.functions.durations import (
    bucket_index,
    bucket_label,
    digest_hours,
    mean_hours,
    report_hours,
)
from repotide.functions.times import DAY, HOUR, seconds_between
from repotide.operators.combine import sum_by_keys
from repotide.operators.ordering import percentile_rank, seconds_at_ranks
from repotide.sources.landing import MANUAL_LOOKBACK_DAYS, SCHEDULED_LOOKBACK_DAYS

_ROUNDING = {"report": report_hours, "digest": digest_hours}
_BUCKET_COLUMNS = (
    "under_4h",
    "under_12h",
    "under_24h",
    "under_3d",
    "under_7d",
    "from_7d",
)


def lead_seconds() -> Column:
    """Return a pull request's lead time in seconds, or null if it is unmerged."""
    return seconds_between("created_at", "merged_at")


def merged(prs: DataFrame) -> DataFrame:
    """Filter to merged pull requests and add `lead_seconds`."""
    return prs.filter(F.isnotnull("merged_at")).withColumn(
        "lead_seconds", lead_seconds()
    )


def pr_lead_times(prs: DataFrame) -> DataFrame:
    """Return the lead time and duration bucket of every merged pull request."""
    return merged(prs).select(
        "repo",
        "number",
        "lead_seconds",
        (F.col("lead_seconds") / HOUR).alias("lead_hours"),
        bucket_label(bucket_index("lead_seconds")).alias("bucket"),
    )


def avg_lead_time(
    prs: DataFrame, rounding: Literal["report", "digest"] = "report"
) -> DataFrame:
    """Return the mean lead time in hours to one decimal place, or 0 if nothing is merged."""
    hours = _ROUNDING[rounding](F.sum("lead_seconds"), F.count("*"))
    return merged(prs).agg(F.coalesce(hours, F.lit(0.0)).alias("avg_lead_time_hours"))


def lead_time_distribution(prs: DataFrame) -> DataFrame:
    """Count merged pull requests per duration bucket; `position` orders the non-empty buckets."""
    counts = merged(prs).groupBy(bucket_index("lead_seconds").alias("index")).count()
    position = F.row_number().over(Window.orderBy("index"))
    return counts.select(
        bucket_label("index").alias("bucket"), position.alias("position"), "count"
    )


def lead_time_profile_by_repo(prs: DataFrame) -> DataFrame:
    """Return each repo's exact p50, p90 and p99 lead times and its count per duration bucket."""
    merges = merged(prs)
    ranks = {
        f"p{percent}_seconds": percentile_rank(percent) for percent in (50, 90, 99)
    }
    percentiles = seconds_at_ranks(merges, ["repo"], "lead_seconds", ranks)
    bucket = bucket_index("lead_seconds")
    bucket_flags = merges.select(
        "repo",
        *(
            (bucket == i).cast("int").alias(name)
            for i, name in enumerate(_BUCKET_COLUMNS)
        ),
    )
    return sum_by_keys(
        ["repo"],
        percentiles.withColumnRenamed("group_size", "merged_count"),
        bucket_flags,
    )


def merge_progress_curve(prs: DataFrame) -> DataFrame:
    """Estimate each repo's cumulative share of pull requests merged by age in days (Kaplan-Meier).

    Lead times cover only merged pull requests, so they understate delays in repos with stale work.
    Here unmerged pull requests are right-censored at the latest creation or merge time in the
    table, and count as `waiting` until then. There is one row for each age with a merge.
    """
    censored_at = prs.agg(F.max(F.greatest("created_at", "merged_at"))).scalar()
    observed_seconds = seconds_between(
        "created_at", F.coalesce("merged_at", censored_at)
    )
    days = F.greatest(ceil_div(observed_seconds, DAY), F.lit(0)).alias("days")
    repo_window = Window.partitionBy("repo")
    survival = F.product(1 - F.col("merged") / F.col("waiting")).over(
        repo_window.orderBy("days")
    )
    return (
        prs.select("repo", days, "merged_at")
        .groupBy("repo", "days")
        .agg(F.count("*").alias("ended"), F.count("merged_at").alias("merged"))
        .withColumn("waiting", F.sum("ended").over(repo_window.orderBy(F.desc("days"))))
        .filter(F.col("merged") > 0)
        .select(
            "repo", "days", "waiting", "merged", (1 - survival).alias("merged_share")
        )
    )


def lookback_blind_spots(
    prs: DataFrame,
    lookbacks: Sequence[int] = (SCHEDULED_LOOKBACK_DAYS, MANUAL_LOOKBACK_DAYS),
) -> DataFrame:
    """Count the stored merges that runs with each lookback would have missed, per repo.

    A run refreshes only recently created pull requests, so one that takes longer than the lookback
    stays unmerged in the store. That lowers the mean lead time from `stored_hours` to `seen_hours`.

    This requires a store backfilled with a much longer lookback. A store loaded only with short
    lookbacks already lacks the slow merges, so an empty result does not prove that none are missed.
    """
    seconds = F.col("lead_seconds")
    captured_seconds = F.when(seconds <= F.col("lookback_days") * DAY, seconds)
    return (
        merged(prs)
        .withColumn("lookback_days", F.explode(F.lit(sorted(set(lookbacks)))))
        .groupBy("repo", "lookback_days")
        .agg(
            F.count("*").alias("merged_count"),
            F.count_if(captured_seconds.isNull()).alias("missed_merges"),
            mean_hours(F.sum(seconds), F.count("*")).alias("stored_hours"),
            mean_hours(F.sum(captured_seconds), F.count(captured_seconds)).alias(
                "seen_hours"
            ),
        )
        .filter(F.col("missed_merges") > 0)
    )
