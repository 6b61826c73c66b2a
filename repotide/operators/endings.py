"""Pull request outcomes: merged, abandoned or open.

The store records only merges, so these analyses also read the separately collected close events.
Reopen events are not collected and can only be inferred from a later close or merge. Until then,
a reopened pull request counts as abandoned.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.arithmetic import total
from repotide.functions.durations import mean_hours
from repotide.functions.times import week_start_date, monday_week, seconds_between
from repotide.operators.turnaround import (
    PR_KEY,
    exclude_self_reviews,
    candidate_reviews,
)

MERGED, ABANDONED, OPEN = OUTCOMES = ("merged", "abandoned", "open")


def pull_request_outcomes(prs: DataFrame, closures: DataFrame) -> DataFrame:
    """Return each pull request's `outcome`, `ended_at` and `times_reopened`.

    A merge is final, with or without a close event. Any other pull request is abandoned at its last
    close event, or open if it has none. A close event whose timestamp is null or precedes creation
    still closes the pull request but supplies no end time. Close events are deduplicated, and those
    for unknown pull requests are ignored.
    """
    closed_at = F.when(F.col("closed_at") >= F.col("created_at"), F.col("closed_at"))
    closure_stats = (
        closures.withColumnRenamed("pr_number", "number")
        .distinct()
        .join(prs, PR_KEY)
        .groupBy(*PR_KEY)
        .agg(
            F.max(closed_at).alias("last_closed_at"),
            F.count(closed_at).alias("closings"),
            F.count_if(closed_at < F.col("merged_at")).alias("before_merge"),
        )
    )
    is_merged = F.isnotnull("merged_at")
    outcome = (
        F.when(is_merged, MERGED)
        .when(F.isnotnull("closings"), ABANDONED)
        .otherwise(OPEN)
    )
    reopen_count = F.when(is_merged, F.col("before_merge")).otherwise(
        F.col("closings") - 1
    )
    return prs.join(closure_stats, PR_KEY, "left").select(
        *PR_KEY,
        outcome.alias("outcome"),
        "created_at",
        F.coalesce("merged_at", "last_closed_at").alias("ended_at"),
        F.greatest(reopen_count, F.lit(0)).alias("times_reopened"),
    )


def abandoned_work_by_repo(
    prs: DataFrame, closures: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarize abandoned pull requests per repo: counts, time to abandonment and review effort.

    `abandoned_share` is the fraction of ended pull requests that were abandoned, or null if none
    has ended. `reviews_spent` counts the distinct qualifying reviews of abandoned pull requests,
    and `abandoned_unreviewed` counts abandoned pull requests with no such review.
    """
    review_counts = (
        exclude_self_reviews(
            candidate_reviews(reviews).distinct(), prs.filter(F.isnull("merged_at"))
        )
        .groupBy(*PR_KEY)
        .agg(F.count("*").alias("reviews"))
    )
    is_abandoned = F.col("outcome") == ABANDONED
    ended_count = F.count_if(F.col("outcome") != OPEN)
    seconds_open = F.when(is_abandoned, seconds_between("created_at", "ended_at"))
    return (
        pull_request_outcomes(prs, closures)
        .join(review_counts, PR_KEY, "left")
        .groupBy("repo")
        .agg(
            *(
                F.count_if(F.col("outcome") == name).alias(f"{name}_count")
                for name in OUTCOMES
            ),
            F.try_divide(F.count_if(is_abandoned), ended_count).alias(
                "abandoned_share"
            ),
            mean_hours(F.sum(seconds_open), F.count(seconds_open)).alias(
                "hours_to_abandon"
            ),
            F.count_if(is_abandoned & F.isnull("reviews")).alias(
                "abandoned_unreviewed"
            ),
            total(F.when(is_abandoned, F.col("reviews"))).alias("reviews_spent"),
        )
    )


def open_pull_requests_weekly(prs: DataFrame, closures: DataFrame) -> DataFrame:
    """Count opened, merged, abandoned and `still_open` pull requests per repo and week.

    Weeks start on Monday, and those without events are omitted. A pull request whose end time is
    null or precedes its creation counts as ended in the week it was opened.
    """
    open_event = F.struct(
        F.lit("opened").alias("change"), F.col("created_at").alias("at")
    )
    end_event = F.struct(
        F.col("outcome").alias("change"),
        F.greatest("created_at", "ended_at").alias("at"),
    )
    event_types = ("opened", MERGED, ABANDONED)
    net_change = F.col("opened") - F.col(MERGED) - F.col(ABANDONED)
    running_window = Window.partitionBy("repo").orderBy("week_start")
    return (
        pull_request_outcomes(prs, closures)
        .select("repo", F.inline(F.array(open_event, end_event)))
        .filter(F.col("change").isin(*event_types))
        .groupBy("repo", week_start_date(monday_week("at")).alias("week_start"))
        .agg(
            *(
                F.count_if(F.col("change") == event).alias(event)
                for event in event_types
            )
        )
        .withColumn("still_open", F.sum(net_change).over(running_window))
    )
