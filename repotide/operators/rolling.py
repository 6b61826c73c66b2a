"""Lead time over a rolling window of days, with an exact median.

Rolling counts and means use each repo's daily aggregates. Medians need the individual lead times:
small windows sort them directly, while large windows use distributed frequency counts.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from repotide.functions.arithmetic import median_of_sorted
from repotide.functions.durations import mean_hours
from repotide.functions.times import HOUR, epoch_day
from repotide.operators.combine import union_by_name
from repotide.operators.lead_time import merged
from repotide.operators.ordering import median_seconds
from repotide.sources.scratch import materialize

# Maximum number of merges in a window for its median to be computed by sorting.
SMALL_WINDOW = 5000

# These quantile estimates always bracket the median, as the sketch's rank error is at most 0.0001.
_MEDIAN_BOUND_QUANTILES = [0.499, 0.501]

_KEY = ["repo", "day"]


def rolling_lead_time_trend(prs: DataFrame, window_days: int = 30) -> DataFrame:
    """Return the mean and median lead time over the trailing `window_days`, per repo and merge date."""
    repo_window = Window.partitionBy("repo").orderBy("day")
    trailing_window = repo_window.rangeBetween(1 - window_days, 0)
    leading_window = repo_window.rangeBetween(0, window_days - 1)
    is_large = F.col("window_count") > SMALL_WINDOW

    merged_prs = merged(prs).select(
        "repo", epoch_day("merged_at").alias("day"), "lead_seconds"
    )
    daily_stats = merged_prs.groupBy(*_KEY).agg(
        F.count("*").alias("merged_count"),
        F.sum("lead_seconds").alias("seconds"),
        F.percentile_approx("lead_seconds", _MEDIAN_BOUND_QUANTILES).alias("middle"),
    )
    rolling_aggs = {
        "window_count": F.sum("merged_count"),
        "seconds": F.sum("seconds"),
        "low": F.min(F.col("middle")[0]),
        "high": F.max(F.col("middle")[1]),
    }
    large_windows = F.collect_list(
        F.when(is_large, F.struct("day", "low", "high"))
    ).over(leading_window)
    window_stats = materialize(
        daily_stats.withColumns(
            {name: agg.over(trailing_window) for name, agg in rolling_aggs.items()}
        )
        .withColumn("large_windows", large_windows)
        .withColumn("in_small_window", F.bool_or(~is_large).over(leading_window))
        .drop("middle", "low", "high"),
        "merge-days",
    )
    return union_by_name(
        _median_by_sorting(merged_prs, window_stats, trailing_window).filter(~is_large),
        _median_by_counting(merged_prs, window_stats).join(
            window_stats.filter(is_large), _KEY
        ),
    ).select(
        "repo",
        F.date_from_unix_date("day").alias("merge_date"),
        "merged_count",
        "window_count",
        mean_hours(F.col("seconds"), F.col("window_count")).alias("mean_hours"),
        (F.col("median") / HOUR).alias("median_hours"),
    )


def _median_by_sorting(
    merged_prs: DataFrame, window_stats: DataFrame, trailing_window: WindowSpec
) -> DataFrame:
    """Compute each day's rolling `median` by sorting. The result is only valid for small windows.

    Lead times are collected only for days that fall in a small window. Within any one window, two
    small windows cover all such days, so no array exceeds twice `SMALL_WINDOW`.
    """
    small_window_days = window_stats.filter("in_small_window").drop("large_windows")
    return (
        merged_prs.join(small_window_days, _KEY)
        .groupBy(*small_window_days.columns)
        .agg(F.collect_list("lead_seconds").alias("times"))
        .withColumn(
            "times",
            F.sort_array(F.flatten(F.collect_list("times").over(trailing_window))),
        )
        .withColumn("median", median_of_sorted("times"))
    )


def _median_by_counting(merged_prs: DataFrame, window_stats: DataFrame) -> DataFrame:
    """Compute each large window's `median` by exploding merges into the windows that contain them.

    A window's median is bounded by its daily medians. Clamping lead times to those bounds preserves
    the result and lets each task pre-aggregate the clamped values before the shuffle.
    """
    clamped_lead_times = (
        merged_prs.join(window_stats.filter(F.size("large_windows") > 0), _KEY)
        .select("repo", "lead_seconds", F.inline("large_windows"))
        .withColumn("lead_seconds", F.least(F.greatest("lead_seconds", "low"), "high"))
    )
    return median_seconds(clamped_lead_times, _KEY, "lead_seconds")
