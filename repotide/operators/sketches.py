"""Approximate store-wide metrics. Only mergeable sketches are shuffled, never raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.names import is_human_author
from repotide.functions.times import epoch_day, month_label, month_number
from repotide.operators.lead_time import lead_seconds
from repotide.operators.rankings import contributions
from repotide.operators.turnaround import with_first_review

# A frequent-items sketch tracking m items has a count error of at most (this / m) * total rows.
_FREQUENT_ITEMS_ERROR = 3.5

_MERGE_SALT_BUCKETS = 256


def approx_duration_percentiles(
    prs: DataFrame,
    reviews: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate lead time and turnaround percentiles per creation month and overall ('all').

    Each estimate is an observed duration whose rank is off by at most `rank_error` * group size.
    """
    durations = (
        with_first_review(prs, reviews)
        .select(
            month_number("created_at").alias("month"),
            lead_seconds().alias("lead_time"),
            F.col("turnaround_seconds").alias("turnaround"),
        )
        .unpivot("month", ["lead_time", "turnaround"], "metric", "seconds")
        .filter(F.isnotnull("seconds"))
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("seconds", quantiles, math.ceil(1 / rank_error))
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        durations.groupingSets([("metric", "month"), ("metric",)], "metric", "month")
        .agg(
            F.count("*").alias("pr_count"),
            estimates.cast("array<double>").alias("estimates"),
        )
        .select("*", F.explode(by_percentile).alias("percentile", "estimate_seconds"))
        .withColumn("month", F.coalesce(month_label("month"), F.lit("all")))
        .select("metric", "month", "percentile", "pr_count", "estimate_seconds")
    )


def approx_active_contributors(
    commits: DataFrame, windows: Sequence[int] = (1, 30, 90), precision_bits: int = 14
) -> DataFrame:
    """Count commits and estimate distinct human authors in windows ending on each commit date.

    Commits are scanned once into daily HyperLogLog sketches, which are then unioned per window. The
    default precision has a standard error of 0.8%.
    """
    daily_sketches = (
        commits.filter(is_human_author("author"))
        .groupBy(epoch_day("committed_at").alias("day"))
        .agg(
            F.count("*").alias("commits"),
            F.hll_sketch_agg("author", precision_bits).alias("authors"),
        )
    )
    window_ends = F.sequence("day", F.col("day") + F.col("window_days") - 1)
    return (
        daily_sketches.withColumn("window_days", F.explode(F.lit(sorted(set(windows)))))
        .withColumn("end", F.explode(window_ends))
        .groupBy(F.date_from_unix_date("end").alias("activity_date"), "window_days")
        .agg(
            F.sum("commits").alias("commit_count"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("active_authors"),
            F.bool_or(F.col("day") == F.col("end")).alias("ends_on_activity"),
        )
        .filter("ends_on_activity")
        .drop("ends_on_activity")
    )


def approx_dominant_contributors(
    commits: DataFrame,
    prs: DataFrame,
    reviews: DataFrame,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find heavy hitters with at least `min_share` of all commits, pull requests or review rows.

    All such contributors are returned, and none below `min_share - tolerance`. The count error is
    less than half of `tolerance` times the total. Sketches are merged in a salted two-stage
    aggregation, so that no single task receives them all.
    """
    threshold = min_share - tolerance / 2
    max_items_tracked = F.lit(math.ceil(2 * _FREQUENT_ITEMS_ERROR / tolerance))
    max_heavy_hitters = F.lit(math.ceil(1 / (min_share - tolerance)))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("name"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_heavy_hitters
    )
    return (
        contributions(commits, prs, reviews)
        .withColumn("lane", F.spark_partition_id() % _MERGE_SALT_BUCKETS)
        .groupBy("section", "lane")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("total"))
        .groupBy("section")
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select("section", F.inline(frequent_items).alias("name", "estimate"), "total")
        .filter(F.col("estimate") >= threshold * F.col("total"))
    )
