"""Contributor activity views. Commit author names and logins are separate keys, matched exactly.

Every window runs over one row per day or month, so highly active contributors do not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.arithmetic import total
from repotide.functions.durations import mean_hours
from repotide.functions.names import is_bot, is_human_author, is_known_login, repo_owner
from repotide.functions.times import epoch_day, month_label, month_number
from repotide.operators.combine import sum_by_keys, union_by_name
from repotide.operators.lead_time import lead_seconds
from repotide.operators.turnaround import with_first_review


def contributor_profiles(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Summarize each login's authored pull requests, distinct reviews, repos and active period."""
    pr_events = prs.select(
        F.col("author").alias("login"),
        "repo",
        F.col("created_at").alias("seen_at"),
        F.lit(1).alias("prs_opened"),
        F.isnotnull("merged_at").cast("int").alias("prs_merged"),
        lead_seconds().alias("lead_seconds"),
    )
    review_events = reviews.distinct().select(
        F.col("reviewer").alias("login"),
        "repo",
        F.col("submitted_at").alias("seen_at"),
        F.lit(1).alias("reviews_given"),
    )
    profiles = (
        union_by_name(pr_events, review_events)
        .filter(is_known_login("login"))
        .groupBy("login")
        .agg(
            *(
                total(name).alias(name)
                for name in ("prs_opened", "prs_merged", "reviews_given")
            ),
            F.count_distinct("repo").alias("repo_count"),
            F.min("seen_at").alias("first_seen_at"),
            F.max("seen_at").alias("last_seen_at"),
            mean_hours(F.sum("lead_seconds"), F.sum("prs_merged")).alias(
                "avg_lead_time_hours"
            ),
        )
    )
    return profiles.select(
        "login", is_bot("login").alias("is_bot"), *profiles.columns[1:]
    )


def bot_share_monthly(
    prs: DataFrame, commits: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the monthly bot count and share of commits, pull requests and distinct reviews."""
    sources = {
        "commits": commits.select("author", "committed_at"),
        "prs": prs.select("author", "created_at"),
        "reviews": reviews.distinct().select("reviewer", "submitted_at"),
    }
    events = union_by_name(
        *(
            df.toDF("name", "time").withColumn("activity", F.lit(activity))
            for activity, df in sources.items()
        )
    )
    # Non-bot names all map to null, so they add only one row per month to the shuffle.
    bot_name = F.when(is_bot("name"), F.col("name")).alias("bot")
    return (
        events.groupBy("activity", month_number("time").alias("month"), bot_name)
        .count()
        .groupBy("activity", "month")
        .agg(
            F.sum("count").alias("total"),
            total(F.when(F.isnotnull("bot"), F.col("count"))).alias("bot_count"),
            F.count("bot").alias("bot_names"),
        )
        .withColumn("month", F.coalesce(month_label("month"), F.lit("undated")))
        .withColumn("bot_share", F.col("bot_count") / F.col("total"))
    )


def contributor_retention_cohorts(commits: DataFrame) -> DataFrame:
    """Compute monthly author retention per owner, with cohorts defined by first commit month."""
    active_months = (
        commits.filter(is_human_author("author"))
        .withColumns(
            {"owner": repo_owner("repo"), "month": month_number("committed_at")}
        )
        .select("owner", "author", "month")
        .distinct()
    )
    cohort_counts = (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("owner", "author"))
        )
        .groupBy(
            "owner", "cohort", (F.col("month") - F.col("cohort")).alias("months_since")
        )
        .agg(F.count("*").alias("active_authors"))
    )
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_authors").over(Window.partitionBy("owner", "cohort"))
    return cohort_counts.withColumn("cohort_size", cohort_size).withColumns(
        {
            "cohort": month_label("cohort"),
            "retention": F.col("active_authors") / F.col("cohort_size"),
        }
    )


def newcomer_experience(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare metrics for authors' 'first' and 'later' pull requests in each repo.

    A single aggregation per author yields both their totals and their first pull request. The
    'later' metrics are derived by subtraction, which avoids sorting each author's pull requests.
    """
    metrics = {
        "pr_count": F.lit(1),
        "merged_count": F.isnotnull("merged_at"),
        "reviewed_count": F.isnotnull("turnaround_seconds"),
        "seconds": F.coalesce("turnaround_seconds", F.lit(0)),
    }
    author_stats = (
        with_first_review(prs.filter(is_human_author("author")), reviews)
        .withColumns({name: value.cast("bigint") for name, value in metrics.items()})
        .groupBy("repo", "author")
        .agg(
            F.min(F.struct("created_at", "number", *metrics)).alias("first"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )
    first_metrics = [F.col(f"first.{name}").alias(name) for name in metrics]
    later_metrics = [
        (F.col(name) - F.col(f"first.{name}")).alias(name) for name in metrics
    ]
    metrics_by_kind = F.array(
        F.struct(F.lit("first").alias("kind"), *first_metrics),
        F.struct(F.lit("later").alias("kind"), *later_metrics),
    )
    return (
        sum_by_keys(
            ["repo", "kind"], author_stats.select("repo", F.inline(metrics_by_kind))
        )
        .filter(F.col("pr_count") > 0)
        .withColumn(
            "avg_turnaround_hours",
            mean_hours(F.col("seconds"), F.col("reviewed_count")),
        )
        .drop("seconds")
    )


def commit_streaks(commits: DataFrame) -> DataFrame:
    """Return each author's active UTC days, longest streak (earliest on ties) and longest gap."""
    author_window = Window.partitionBy("author").orderBy("day")
    streaks = (
        commits.select("author", epoch_day("committed_at").alias("day"))
        .distinct()
        .withColumns(
            {
                # Gaps and islands: day minus row number is constant across consecutive days.
                "streak": F.col("day") - F.row_number().over(author_window),
                "pause": F.col("day") - F.lag("day").over(author_window) - 1,
            }
        )
        .groupBy("author", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("pause").alias("pause"),
        )
    )
    longest_streak_start = F.min_by("start", F.struct(-F.col("days"), "start"))
    return streaks.groupBy("author").agg(
        F.sum("days").alias("active_days"),
        F.max("days").alias("longest_streak"),
        F.date_from_unix_date(longest_streak_start).alias("streak_start"),
        F.coalesce(F.max("pause"), F.lit(0)).cast("bigint").alias("longest_break"),
    )
