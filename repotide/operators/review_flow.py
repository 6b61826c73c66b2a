"""Pull request review metrics: cycle stages, coverage, backlog and reviewer responsiveness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.arithmetic import ceil_div, floor_div
from repotide.functions.names import APPROVED, CHANGES_REQUESTED
from repotide.functions.times import (
    DAY,
    HOUR,
    days_before,
    add_seconds,
    seconds_between,
)
from repotide.operators.combine import join_summary
from repotide.operators.lead_time import merged
from repotide.operators.ordering import median_seconds
from repotide.operators.turnaround import (
    PR_KEY,
    exclude_self_reviews,
    drop_undated_reviews,
    candidate_reviews,
    with_first_review,
)
from repotide.sources.landing import SCHEDULED_LOOKBACK_DAYS, Run
from repotide.sources.scratch import materialize


def _latest_in_state(state: str) -> Column:
    return F.max(F.when(F.col("state") == state, F.col("submitted_at")))


def _summarize_pre_merge_reviews(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each merged pull request to a summary of its dated qualifying reviews up to the merge."""
    merged_prs = merged(prs)
    per_reviewer = (
        exclude_self_reviews(
            drop_undated_reviews(candidate_reviews(reviews)).distinct(), merged_prs
        )
        .filter(F.col("submitted_at") <= F.col("merged_at"))
        .groupBy(*PR_KEY, "reviewer")
        .agg(
            F.min("submitted_at").alias("first_at"),
            _latest_in_state(APPROVED).alias("approved_at"),
            _latest_in_state(CHANGES_REQUESTED).alias("objected_at"),
            F.count_if(F.col("state") == CHANGES_REQUESTED).alias("change_requests"),
        )
    )
    # A change request is unresolved unless the same reviewer approved strictly later.
    is_unresolved = F.col("objected_at") == F.greatest("objected_at", "approved_at")
    per_pull_request = per_reviewer.groupBy(*PR_KEY).agg(
        F.min("first_at").alias("first_at"),
        F.max("approved_at").alias("approved_at"),
        F.count_if(is_unresolved).alias("objections"),
        F.sum("change_requests").alias("change_requests"),
        F.count("*").alias("reviewer_count"),
    )
    return merged_prs.join(per_pull_request, PR_KEY, "left").fillna(
        0, ["objections", "change_requests", "reviewer_count"]
    )


def pr_cycle_stages(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Split each lead time into stages at the first review and the last pre-merge approval."""
    return _summarize_pre_merge_reviews(prs, reviews).select(
        *PR_KEY,
        seconds_between("created_at", "first_at").alias("pickup_seconds"),
        seconds_between("first_at", "approved_at").alias("review_seconds"),
        seconds_between("approved_at", "merged_at").alias("merge_wait_seconds"),
        "lead_seconds",
        "change_requests",
        "reviewer_count",
    )


def review_coverage_at_merge(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count merges per repo by outcome: changes requested, approved, comments only or unreviewed."""
    outcomes = {
        "over_objection": F.col("objections") > 0,
        "approved": F.isnotnull("approved_at"),
        "comments_only": F.col("reviewer_count") > 0,
        "unreviewed": F.lit(True),
    }
    outcome = F.coalesce(
        *(F.when(condition, name) for name, condition in outcomes.items())
    )
    return (
        _summarize_pre_merge_reviews(prs, reviews)
        .groupBy("repo")
        .agg(
            F.count("*").alias("merged_count"),
            *(F.count_if(outcome == name).alias(name) for name in outcomes),
        )
        .withColumn("approved_share", F.col("approved") / F.col("merged_count"))
    )


def review_backlog_daily(
    prs: DataFrame, reviews: DataFrame, max_wait_days: int = SCHEDULED_LOOKBACK_DAYS
) -> DataFrame:
    """Count each repo's pull requests awaiting a first review at each UTC midnight.

    A wait ends with a dated qualifying review or the merge. The store cannot distinguish closed from
    open pull requests, so waits are capped at `max_wait_days`, which also bounds the daily explode.
    """
    expires_at = add_seconds("created_at", max_wait_days * DAY)
    ends_at = F.least("first_review_at", "merged_at", expires_at)
    wait_intervals = with_first_review(prs, drop_undated_reviews(reviews)).select(
        "repo",
        "created_at",
        ceil_div(F.unix_seconds("created_at"), DAY).alias("first_day"),
        (ceil_div(F.unix_seconds(ends_at), DAY) - 1).alias("last_day"),
    )
    return (
        wait_intervals.filter(F.col("first_day") <= F.col("last_day"))
        .withColumn("day", F.explode(F.sequence("first_day", "last_day")))
        .groupBy("repo", "day")
        .agg(F.count("*").alias("waiting"), F.min("created_at").alias("oldest"))
        .select(
            "repo",
            F.date_from_unix_date(F.col("day").cast("int")).alias("backlog_date"),
            "waiting",
            (F.col("day") * DAY - F.unix_seconds("oldest")).alias(
                "oldest_wait_seconds"
            ),
        )
    )


def stale_unmerged_pull_requests(
    prs: DataFrame, reviews: DataFrame, run: Run | None
) -> DataFrame:
    """Return unmerged PRs older than the lookback of `run` (if given), with their latest review."""
    as_of = F.lit(run.at if run else None).cast("timestamp")
    cutoff = days_before(as_of, F.lit(run.lookback_days if run else None))
    stale_prs = prs.filter(F.isnull("merged_at") & (F.col("created_at") < cutoff))
    recency_sort_key = F.struct(
        (-F.unix_seconds("submitted_at")).alias("age"),
        "reviewer",
        "state",
        "submitted_at",
    )
    latest_reviews = (
        drop_undated_reviews(reviews)
        .groupBy("repo", F.col("pr_number").alias("number"))
        .agg(F.min(recency_sort_key).alias("last"))
    )
    idle_seconds = seconds_between(F.greatest("created_at", "last.submitted_at"), as_of)
    return stale_prs.join(latest_reviews, PR_KEY, "left").select(
        *PR_KEY,
        "author",
        F.col("last.submitted_at").alias("last_review_at"),
        F.col("last.reviewer").alias("last_reviewer"),
        F.col("last.state").alias("last_state"),
        floor_div(idle_seconds, DAY).alias("idle_days"),
    )


def reviewer_responsiveness(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count PRs reviewed, approved and reviewed first per reviewer, with the median response time."""
    per_reviewer = (
        drop_undated_reviews(candidate_reviews(reviews))
        .groupBy(*PR_KEY, "reviewer")
        .agg(
            F.min("submitted_at").alias("first_at"),
            F.bool_or(F.col("state") == APPROVED).alias("approved"),
        )
    )
    response_seconds = seconds_between("created_at", "first_at").alias("seconds")
    responses = materialize(
        exclude_self_reviews(per_reviewer, prs).select(
            *PR_KEY, "reviewer", "approved", response_seconds
        ),
        "responses",
    )
    fastest_responses = responses.groupBy(*PR_KEY).agg(
        F.min("seconds").alias("fastest")
    )
    counts = (
        join_summary(responses, fastest_responses, PR_KEY)
        .groupBy("reviewer")
        .agg(
            F.count("*").alias("prs_reviewed"),
            F.count_if(F.col("seconds") == F.col("fastest")).alias("times_first"),
            F.count_if("approved").alias("prs_approved"),
        )
    )
    medians = median_seconds(responses, ["reviewer"], "seconds").select(
        "reviewer", (F.col("median") / HOUR).alias("median_response_hours")
    )
    return counts.join(medians, "reviewer")
