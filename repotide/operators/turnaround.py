"""Review turnaround: the time from pull request creation to its first qualifying review.

A review qualifies if its pull request is stored, its state is in `VALID_REVIEW_STATES`, and the
reviewer is neither a bot nor the author. A qualifying review with a null timestamp may have been
the first, so turnaround is null for that pull request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.arithmetic import round_div
from repotide.functions.durations import report_hours
from repotide.functions.names import VALID_REVIEW_STATES, is_bot
from repotide.functions.times import HOUR, seconds_between
from repotide.operators.ordering import top_per_group
from repotide.schemas import REVIEWS

PR_KEY = ["repo", "number"]

# Epoch seconds used for reviews with a null timestamp, so they sort before all dated reviews.
UNDATED_SENTINEL = -(2**62)


def human_reviews(reviews: DataFrame) -> DataFrame:
    """Filter out bot reviews."""
    return reviews.filter(~is_bot("reviewer"))


def candidate_reviews(reviews: DataFrame) -> DataFrame:
    """Return non-bot reviews with a valid state, renaming `pr_number` to match `PR_KEY`."""
    valid_reviews = human_reviews(reviews).filter(
        F.col("state").isin(*VALID_REVIEW_STATES)
    )
    return valid_reviews.withColumnRenamed("pr_number", "number")


def drop_undated_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.isnotnull("submitted_at"))


def exclude_self_reviews(reviews: DataFrame, prs: DataFrame) -> DataFrame:
    """Join reviews to pull requests on `PR_KEY` and filter out self-reviews."""
    return reviews.join(prs, PR_KEY).filter(F.col("reviewer") != F.col("author"))


def qualifying_reviews(reviews: DataFrame, prs: DataFrame) -> DataFrame:
    """Return the reviews that count toward turnaround, including duplicates."""
    qualifying = exclude_self_reviews(candidate_reviews(reviews), prs)
    return qualifying.withColumnRenamed("number", "pr_number").select(*REVIEWS.columns)


def review_qualification(reviews: DataFrame, prs: DataFrame) -> DataFrame:
    """Add a `verdict` to each review: 'qualifying' or the first matching exclusion reason."""
    authors = prs.select("repo", F.col("number").alias("pr_number"), "author")
    verdict = (
        F.when(is_bot("reviewer"), "bot")
        .when(F.isnull("author"), "unknown_pr")
        .when(F.col("reviewer") == F.col("author"), "self")
        .when(~F.col("state").isin(*VALID_REVIEW_STATES), "other_state")
        .otherwise("qualifying")
    )
    return reviews.join(authors, ["repo", "pr_number"], "left").select(
        *REVIEWS.columns, verdict.alias("verdict")
    )


def review_epoch_seconds() -> Column:
    """Return `submitted_at` in epoch seconds, or `UNDATED_SENTINEL` if it is null."""
    return F.coalesce(F.unix_seconds("submitted_at"), F.lit(UNDATED_SENTINEL))


def response_times(reviews: DataFrame) -> DataFrame:
    """Select `PR_KEY`, `reviewer` and the epoch time (`second`) of each candidate review."""
    return candidate_reviews(reviews).select(
        *PR_KEY, "reviewer", review_epoch_seconds().alias("second")
    )


def earliest_responders(responses: DataFrame) -> DataFrame:
    """Return each pull request's first reviewer (`leader`) and its first two reviewers' times.

    At most one of the two is the author, so their earliest response times are enough to find the
    first qualifying review. Pre-aggregating to one row per pull request avoids skew in the join.
    """
    per_reviewer = responses.groupBy(*PR_KEY, "reviewer").agg(
        F.min("second").alias("second")
    )
    is_first = F.col("position") == 1
    return (
        top_per_group(per_reviewer, PR_KEY, ["second", "reviewer"], k=2)
        .groupBy(*PR_KEY)
        .agg(
            F.max(F.when(is_first, F.col("reviewer"))).alias("leader"),
            F.min("second").alias("leader_second"),
            F.max(F.when(~is_first, F.col("second"))).alias("runner_up_second"),
        )
    )


def first_response_epoch_seconds() -> Column:
    """Return the time of the first non-author response in epoch seconds.

    Requires the columns from `earliest_responders` and the pull request's `author`.
    """
    is_self_review = F.col("leader") == F.col("author")
    return F.when(is_self_review, F.col("runner_up_second")).otherwise(
        F.col("leader_second")
    )


def first_response_time() -> Column:
    """Return the timestamp of the first non-author response, or null if missing or undated."""
    epoch_seconds = first_response_epoch_seconds()
    return F.timestamp_seconds(F.when(epoch_seconds != UNDATED_SENTINEL, epoch_seconds))


def with_first_review(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `has_review`, `first_review_at` and `turnaround_seconds` to every pull request."""
    return (
        prs.join(earliest_responders(response_times(reviews)), PR_KEY, "left")
        .select(
            *prs.columns,
            first_response_epoch_seconds().isNotNull().alias("has_review"),
            first_response_time().alias("first_review_at"),
        )
        .withColumn(
            "turnaround_seconds", seconds_between("created_at", "first_review_at")
        )
    )


def pr_first_review_turnaround(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return first review time and turnaround for each pull request with a qualifying review."""
    hours = F.col("turnaround_seconds") / HOUR
    return (
        with_first_review(prs, reviews)
        .filter("has_review")
        .select(
            *PR_KEY,
            "first_review_at",
            "turnaround_seconds",
            hours.alias("turnaround_hours"),
        )
    )


def first_review(reviews: DataFrame, prs: DataFrame) -> DataFrame:
    """Return each pull request's earliest qualifying review time, or null if any is undated."""
    return pr_first_review_turnaround(prs, reviews).select(
        "repo",
        F.col("number").alias("pr_number"),
        F.col("first_review_at").alias("submitted_at"),
    )


def pr_turnaround(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the turnaround of each pull request with a known first review time."""
    reviewed_prs = pr_first_review_turnaround(prs, reviews).filter(
        F.isnotnull("first_review_at")
    )
    return reviewed_prs.drop("first_review_at")


def turnaround_by_repo(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute mean turnaround per repo in hours, rounded to one decimal place."""
    hours = report_hours(F.sum("turnaround_seconds"), F.count("*"))
    return pr_turnaround(prs, reviews).groupBy("repo").agg(hours.alias("avg_hours"))


def mean_of_rounded_hours() -> Column:
    """Return the unweighted mean of the rounded per-repo `avg_hours`, or 0 for empty input."""
    tenths = F.round(F.col("avg_hours") * 10).cast("bigint")
    return F.coalesce(round_div(F.sum(tenths), F.count("*")) / 10, F.lit(0.0))


def average_across_repos(by_repo: DataFrame) -> DataFrame:
    """Return the unweighted mean of per-repo `avg_hours` as a single row."""
    return by_repo.agg(mean_of_rounded_hours().alias("avg_hours"))


def turnaround_overall(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute overall turnaround, averaged over repos rather than pull requests."""
    return average_across_repos(turnaround_by_repo(prs, reviews))
