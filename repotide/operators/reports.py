"""Composite reports as flat DataFrames. `operators.report_shapes` converts them to JSON form.

Row-numbering windows run over top-N lists or weekly aggregates, so they stay small at any scale.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.arithmetic import as_column
from repotide.functions.durations import bucket_index, bucket_label, report_hours
from repotide.functions.times import HOURS_PER_WEEK, hour_of_week, week_label, year_week
from repotide.operators import heatmaps, lead_time, rankings, turnaround, volume
from repotide.operators.combine import sum_by_keys, union_by_name
from repotide.operators.ordering import number_rows

# Number of top reviewers and latest weeks included in a run digest.
DIGEST_LENGTH = 3

SUMMARY_FIGURES = ("pr_count", "commit_count", "avg_lead_time_hours")


def _build_section(
    name: str, counts: DataFrame, label_col: str, *order_by: Column | str
) -> DataFrame:
    return counts.withColumn("section", F.lit(name)).select(
        "section",
        F.row_number()
        .over(Window.partitionBy("section").orderBy(*order_by))
        .alias("position"),
        F.col(label_col).alias("label"),
        *(column for column in counts.columns if column != label_col),
    )


def _build_ranking_section(name: str, counts: DataFrame, label_col: str) -> DataFrame:
    return _build_section(name, counts, label_col, F.desc("count"), label_col)


def _build_series_section(name: str, weekly_counts: DataFrame) -> DataFrame:
    return _build_section(name, weekly_counts, "week", "week")


def mean_lead_hours() -> Column:
    """Return the mean lead time in hours for display, from total `lead_seconds` and `merged_count`."""
    return F.coalesce(
        report_hours(F.col("lead_seconds"), F.col("merged_count")), F.lit(0.0)
    )


def cell_position(dow: Column, hour: Column) -> Column:
    """Return the 1-based hour-of-week index."""
    return dow * 24 + hour + 1


def with_cell_position(cells: DataFrame) -> DataFrame:
    """Add an hour-of-week `position` column derived from `dow` and `hour`."""
    return cells.withColumn("position", cell_position(F.col("dow"), F.col("hour")))


def summary(prs: DataFrame, commits: DataFrame) -> DataFrame:
    """Return a single row with the pull request count, commit count and mean lead time."""
    totals = sum_by_keys(
        [], volume.pull_request_increments(prs), volume.commit_count(commits)
    )
    return totals.withColumn("avg_lead_time_hours", mean_lead_hours()).select(
        F.lit(1).alias("position"), *SUMMARY_FIGURES
    )


def timeseries(commits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return weekly commit counts and the top ten reviewers by review count."""
    return union_by_name(
        _build_series_section("weekly_commits", volume.commits_per_week(commits)),
        _build_ranking_section(
            "reviewer_activity", rankings.top_reviewers(reviews), "reviewer"
        ),
    )


def review_turnaround(prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each repo's mean hours to first review, its `position` and the `overall` mean."""
    by_repo = number_rows(turnaround.turnaround_by_repo(prs, reviews), ["repo"])
    return by_repo.withColumn(
        "overall", turnaround.average_across_repos(by_repo).scalar()
    )


def contributors(commits: DataFrame, prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rank commit authors, PR authors and reviewers. Commit names are never matched to logins."""
    return union_by_name(
        _build_ranking_section(
            "commits", rankings.top_commit_authors(commits), "author"
        ),
        _build_ranking_section("prs", rankings.top_pr_authors(prs), "author"),
        _build_ranking_section(
            "reviews", rankings.top_human_reviewers(reviews), "reviewer"
        ),
    )


def run_digest(
    collected_prs: DataFrame,
    collected_commits: DataFrame,
    prs: DataFrame,
    commits: DataFrame,
    reviews: DataFrame,
    weight_col: str | None = None,
) -> DataFrame:
    """Return a run's collected record counts, followed by key metrics for the whole updated store.

    If `commits` and `reviews` are pre-aggregated, `weight_col` names their count column.
    """
    metrics = {
        "prs_collected": volume.pr_count(collected_prs),
        "commits_collected": volume.commit_count(collected_commits),
        "avg_lead_time_hours": lead_time.avg_lead_time(prs, rounding="digest"),
    }
    scalar_defaults = {"position": F.lit(1), "label": F.lit("")}
    reviewers = rankings.top_reviewers(reviews, DIGEST_LENGTH, weight_col)
    return union_by_name(
        *(
            metric_df.toDF("count").withColumns(
                {"section": F.lit(name), **scalar_defaults}
            )
            for name, metric_df in metrics.items()
        ),
        _build_ranking_section("top_reviewers", reviewers, "reviewer"),
        _build_series_section(
            "latest_weeks", volume.latest_weeks(commits, DIGEST_LENGTH, weight_col)
        ),
    ).select(
        "section", "position", "label", F.col("count").cast("double").alias("value")
    )


def dashboard(
    prs: DataFrame, commits: DataFrame, reviews: DataFrame, tz: str = "UTC"
) -> DataFrame:
    """Return one row per dashboard chart mark, with its `position` in the panel's render order.

    `weight` is a slice's share in the reviewer chart and a cell's intensity in the heatmap. Each
    table is scanned once: its aggregates are fanned out to a `slot` in every panel that uses it.
    """
    week = year_week("committed_at")
    cell = hour_of_week("committed_at", tz)
    commits_by_time = commits.groupBy(week.alias("week"), cell.alias("cell")).count()
    lead_seconds = lead_time.lead_seconds()
    prs_by_bucket = prs.groupBy(bucket_index(lead_seconds).alias("bucket")).agg(
        F.count("*").alias("count"),
        F.count(lead_seconds).alias("merged_count"),
        F.sum(lead_seconds).alias("lead_seconds"),
    )
    pr_card, commit_card, hours_card = (
        _slot("cards", F.lit(index)) for index in range(3)
    )
    placeholders = prs.sparkSession.range(0, HOURS_PER_WEEK, 1, 1)
    totals = sum_by_keys(
        ["panel", "slot", "reviewer"],
        _assign_slots(
            commits_by_time,
            commit_card,
            _slot("weeks", "week"),
            _slot("heatmap", "cell"),
        ),
        _assign_slots(
            prs_by_bucket, pr_card, hours_card, _slot("lead_times", "bucket")
        ),
        _assign_slots(
            rankings.top_reviewers(reviews), _slot("reviewers", -F.col("count"))
        ),
        _assign_slots(
            placeholders, pr_card, commit_card, hours_card, _slot("heatmap", "id")
        ),
    )
    return _build_chart_marks(totals)


def _slot(panel: str, slot: Column | str) -> Column:
    return F.struct(
        F.lit(panel).alias("panel"), as_column(slot).cast("bigint").alias("slot")
    )


def _assign_slots(totals: DataFrame, *slots: Column) -> DataFrame:
    exploded = totals.select("*", F.inline(F.array(*slots)))
    return exploded.dropna(subset="slot").drop("week", "cell", "bucket", "id")


def _build_chart_marks(totals: DataFrame) -> DataFrame:
    panel = F.col("panel")
    count = F.col("count")
    panel_window = Window.partitionBy("panel")
    label = (
        F.when(panel == "cards", F.get(F.lit(list(SUMMARY_FIGURES)), "cell"))
        .when(panel == "weeks", week_label("cell"))
        .when(panel == "heatmap", heatmaps.cell_label())
        .when(panel == "lead_times", bucket_label("cell"))
        .otherwise(F.col("reviewer"))
    )
    is_mean = (panel == "cards") & (label == "avg_lead_time_hours")
    weight = F.when(panel == "reviewers", count / F.sum(count).over(panel_window)).when(
        panel == "heatmap", heatmaps.intensity(F.max(count).over(panel_window))
    )
    return (
        totals.withColumn("cell", F.col("slot").try_cast("int"))
        .select("*", *heatmaps.day_and_hour())
        .select(
            panel,
            F.row_number()
            .over(panel_window.orderBy("slot", "reviewer"))
            .alias("position"),
            label.alias("label"),
            F.when(is_mean, mean_lead_hours()).otherwise(count).alias("value"),
            weight.alias("weight"),
        )
    )
