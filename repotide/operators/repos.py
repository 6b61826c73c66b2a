"""Activity metrics aggregated by repo and by owner."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.arithmetic import ceil_div
from repotide.functions.durations import mean_hours, report_hours
from repotide.functions.names import is_human_author, repo_owner
from repotide.functions.times import (
    days_before,
    week_start_date,
    monday_week,
    month_label,
    month_number,
)
from repotide.operators import normalize
from repotide.operators.combine import sum_by_keys
from repotide.operators.lead_time import merged
from repotide.operators.ordering import with_cumulative_counts
from repotide.operators.turnaround import drop_undated_reviews, pr_turnaround
from repotide.operators.volume import pull_request_increments, count_increments
from repotide.sources.landing import MANUAL_LOOKBACK_DAYS, SCHEDULED_LOOKBACK_DAYS
from repotide.sources.scratch import materialize

# Indexed by the grouping ID of a cube over owner and month.
_ROLLUP_LEVELS = ("owner_month", "owner", "month", "total")

# Maximum number of distinct commit deltas ranked in one window partition.
_GROWTH_BAND_WIDTH = 4096


def repo_scorecard(
    prs: DataFrame, commits: DataFrame, reviews: DataFrame, stats: DataFrame
) -> DataFrame:
    """Return the key metrics from all reports for every repo that appears in any table."""
    commits_by_author = commits.groupBy("repo", "author").agg(
        F.count("*").alias("commit_count")
    )
    totals = sum_by_keys(
        ["repo"],
        pull_request_increments(prs, "repo"),
        count_increments(commits_by_author, "commit_authors", "repo", "commit_count"),
        count_increments(reviews, "review_rows", "repo"),
        stats.select("repo", "additions", "deletions"),
        count_increments(
            pr_turnaround(prs, reviews), "reviewed", "repo", "turnaround_seconds"
        ),
    )
    lead_hours = report_hours(F.col("lead_seconds"), F.col("merged_count"))
    turnaround_hours = report_hours(F.col("turnaround_seconds"), F.col("reviewed"))
    return totals.withColumns(
        {
            "avg_lead_time_hours": F.coalesce(lead_hours, F.lit(0.0)),
            "avg_turnaround_hours": turnaround_hours,
        }
    ).drop("lead_seconds", "turnaround_seconds", "reviewed")


def recent_activity_by_repo(
    prs: DataFrame,
    commits: DataFrame,
    reviews: DataFrame,
    as_of: datetime | None,
    lookbacks: Sequence[int] = (SCHEDULED_LOOKBACK_DAYS, MANUAL_LOOKBACK_DAYS),
) -> DataFrame:
    """Count the stored rows a run at `as_of` (if given) would re-ingest, per repo and lookback."""
    keys = ["repo", "lookback_days"]
    now = F.lit(as_of).cast("timestamp")
    max_lookback = max(lookbacks)

    def explode_lookbacks(df: DataFrame, time_col: str) -> DataFrame:
        exploded = df.withColumn(
            "lookback_days", F.explode(F.lit(sorted(set(lookbacks))))
        )
        return exploded.filter(
            F.col(time_col) >= days_before(now, F.col("lookback_days"))
        )

    recent_prs = normalize.recent_pull_requests(prs, now, max_lookback)
    enriched_prs = normalize.with_review_count(recent_prs, reviews, "review_rows")
    recent_commits = normalize.recent_commits(commits, now, max_lookback)
    return sum_by_keys(
        keys,
        explode_lookbacks(enriched_prs, "created_at").select(
            *keys, F.lit(1).alias("pr_count"), "review_rows"
        ),
        count_increments(
            explode_lookbacks(recent_commits, "committed_at"), "commit_count", *keys
        ),
    )


def repo_weekly_activity(
    prs: DataFrame, commits: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count events per repo and week (starting Monday), zero-filling gaps between active weeks.

    Events are aggregated before windowing, so a repo's partition has at most one row per week.
    """
    events = {
        "commit_count": (commits, "committed_at"),
        "prs_opened": (prs, "created_at"),
        "prs_merged": (merged(prs), "merged_at"),
        "distinct_reviews": (drop_undated_reviews(reviews).distinct(), "submitted_at"),
    }
    active_weeks = sum_by_keys(
        ["repo", "active_week"],
        *(
            df.select(
                "repo", monday_week(time_col).alias("active_week"), F.lit(1).alias(name)
            )
            for name, (df, time_col) in events.items()
        ),
    )
    repo_window = Window.partitionBy("repo")
    fill_until = F.coalesce(
        F.lead("active_week").over(repo_window.orderBy("active_week")) - 1,
        "active_week",
    )
    is_active = F.col("week") == F.col("active_week")
    rolling_commits = F.sum("commit_count").over(
        repo_window.orderBy("week").rowsBetween(-3, 0)
    )
    return (
        active_weeks.withColumn("until", fill_until)
        .withColumn("week", F.explode(F.sequence("active_week", "until")))
        .withColumns(
            {name: F.when(is_active, F.col(name)).otherwise(0) for name in events}
        )
        .select(
            "repo",
            week_start_date("week").alias("week_start"),
            *events,
            rolling_commits.alias("commits_4w"),
        )
    )


def owner_monthly_rollup(prs: DataFrame, commits: DataFrame) -> DataFrame:
    """Aggregate activity by owner and month, with subtotals and a grand total marked by '*'.

    A cube replicates each row once per grouping level and distinct count. To limit this, repos and
    authors use separate cubes, both over monthly aggregates rather than raw events.
    """

    def build_monthly_increments(
        df: DataFrame, time_col: str, name: str, *extra_cols: str
    ) -> DataFrame:
        return count_increments(
            df.withColumn("month", month_number(time_col)),
            name,
            "repo",
            "month",
            *extra_cols,
        )

    def build_cube(df: DataFrame, *aggregates: Column) -> DataFrame:
        level = F.get(F.lit(list(_ROLLUP_LEVELS)), F.grouping_id().cast("int"))
        return df.cube("owner", "month").agg(level.alias("level"), *aggregates)

    owner = repo_owner("repo").alias("owner")
    repo_totals = sum_by_keys(
        ["repo", "month"],
        build_monthly_increments(commits, "committed_at", "commit_count"),
        build_monthly_increments(prs, "created_at", "prs_opened"),
        build_monthly_increments(
            merged(prs), "merged_at", "prs_merged", "lead_seconds"
        ),
    )
    sums = [F.sum(name).alias(name) for name in repo_totals.columns[2:]]
    authors = commits.select(
        owner, month_number("committed_at").alias("month"), "author"
    )
    rollup = sum_by_keys(
        ["level", "owner", "month"],
        build_cube(
            repo_totals.select("*", owner),
            *sums,
            F.count_distinct("repo").alias("active_repos"),
        ),
        build_cube(
            authors.distinct(), F.count_distinct("author").alias("commit_authors")
        ),
    )
    display_cols = {
        "owner": F.coalesce("owner", F.lit("*")),
        "month": F.coalesce(month_label("month"), F.lit("*")),
        "avg_lead_time_hours": mean_hours(F.col("lead_seconds"), F.col("prs_merged")),
    }
    return rollup.withColumns(display_cols).drop("lead_seconds")


def repo_period_comparison(
    prs: DataFrame, commits: DataFrame, days: int = 30
) -> DataFrame:
    """Compare each repo's last `days` with the previous period, as of the latest pull request.

    `growth_rank` ranks repos by their increase in commits; ties share a rank.
    """
    max_created_at = prs.agg(F.unix_seconds(F.max("created_at"))).first()[0]
    as_of = F.timestamp_seconds(F.lit(max_created_at).cast("bigint"))

    def split_by_period(df: DataFrame, time_col: str, **metrics: Column) -> DataFrame:
        is_current = F.col(time_col) > days_before(as_of, days)
        periods = {"now": is_current, "before": ~is_current}
        in_range = (F.col(time_col) > days_before(as_of, 2 * days)) & (
            F.col(time_col) <= as_of
        )
        return df.filter(in_range).select(
            "repo",
            *(
                F.when(condition, value).alias(f"{name}_{period}")
                for name, value in metrics.items()
                for period, condition in periods.items()
            ),
        )

    totals = sum_by_keys(
        ["repo"],
        split_by_period(commits, "committed_at", commits=F.lit(1)),
        split_by_period(
            merged(prs), "merged_at", merges=F.lit(1), seconds=F.col("lead_seconds")
        ),
    )
    decline = F.col("commits_before") - F.col("commits_now")
    totals = materialize(totals.withColumn("decline", decline), "period-totals")
    ranks = with_cumulative_counts(
        totals.groupBy("decline").count(), [], "decline", _GROWTH_BAND_WIDTH
    )
    return totals.join(ranks, "decline").select(
        "repo",
        "commits_now",
        "commits_before",
        "merges_now",
        "merges_before",
        mean_hours(F.col("seconds_now"), F.col("merges_now")).alias("lead_hours_now"),
        mean_hours(F.col("seconds_before"), F.col("merges_before")).alias(
            "lead_hours_before"
        ),
        (F.col("below") + 1).alias("growth_rank"),
    )


def repo_bus_factor(commits: DataFrame) -> DataFrame:
    """Return each repo's top author and the fewest authors who account for half of its commits.

    Authors with the same commit count are grouped into a tier. A repo with n commits has fewer than
    sqrt(2n) tiers, so the cumulative sum's partition stays small regardless of the author count.
    """
    tiers = (
        commits.filter(is_human_author("author"))
        .groupBy("repo", "author")
        .agg(F.count("*").alias("each"))
        .groupBy("repo", "each")
        .agg(F.count("*").alias("authors"), F.min("author").alias("first_author"))
        .withColumn("commits", F.col("each") * F.col("authors"))
    )
    cumulative_window = Window.partitionBy("repo").orderBy(F.desc("each"))
    repo_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    half_commits = ceil_div(F.sum("commits").over(repo_window), 2)
    preceding_commits = F.sum("commits").over(cumulative_window) - F.col("commits")
    authors_needed = F.least(
        "authors",
        ceil_div(F.greatest(half_commits - preceding_commits, F.lit(0)), F.col("each")),
    )
    return (
        tiers.withColumn("needed", authors_needed)
        .groupBy("repo")
        .agg(
            F.sum("commits").alias("commit_count"),
            F.sum("authors").alias("author_count"),
            F.sum("needed").alias("bus_factor"),
            F.max_by("first_author", "each").alias("top_author"),
            (F.max("each") / F.sum("commits")).alias("top_share"),
        )
    )
