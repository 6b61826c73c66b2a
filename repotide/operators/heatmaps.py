"""Commit heatmaps by weekday and hour. Sunday is day 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.times import HOURS_PER_WEEK, hour_of_week
from repotide.operators.combine import sum_by_keys

# Weekday labels, starting from day 0.
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

# The colour intensity of an empty cell, and the minimum and range for non-empty cells.
EMPTY_INTENSITY = 0.05
MIN_INTENSITY = 0.15
INTENSITY_RANGE = 0.85


def day_and_hour() -> list[Column]:
    cell = F.col("cell")
    return [(cell / 24).cast("int").alias("dow"), (cell % 24).alias("hour")]


def cell_label() -> Column:
    """Format `dow` and `hour` as a label such as `Sat 09:00`."""
    return F.format_string("%s %02d:00", F.get(F.lit(list(DAY_NAMES)), "dow"), "hour")


def intensity(max_count: Column) -> Column:
    """Return the colour intensity of a cell's `count`, scaled to the grid's `max_count`."""
    scaled_intensity = MIN_INTENSITY + INTENSITY_RANGE * F.col("count") / max_count
    return F.when(F.col("count") > 0, scaled_intensity).otherwise(EMPTY_INTENSITY)


def commit_heatmap(
    commits: DataFrame, tz: str = "UTC", by: Sequence[str] = ()
) -> DataFrame:
    """Count commits per weekday and hour in `tz` and any extra keys in `by`; omit empty cells."""
    counts = commits.groupBy(
        *by, hour_of_week("committed_at", tz).alias("cell")
    ).count()
    return counts.select(*by, *day_and_hour(), "count")


def _build_full_grids(counts: DataFrame, key: str) -> DataFrame:
    """Expand the sparse counts of each `key` into a zero-filled 168-cell grid with intensities."""
    grids = counts.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("cell", "count"))).alias("counts"),
        F.max("count").alias("peak"),
    )
    cells = F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))
    count = F.coalesce(F.try_element_at("counts", "cell"), F.lit(0))
    return (
        grids.withColumn("cell", F.explode(cells))
        .withColumn("count", count)
        .select(
            key, *day_and_hour(), "count", intensity(F.col("peak")).alias("intensity")
        )
    )


def heatmap_grid_local_time(commits: DataFrame, time_zones: Sequence[str]) -> DataFrame:
    """Return all 168 cells per time zone, with tooltip and intensity, in one scan of `commits`."""
    time_zones = list(dict.fromkeys(time_zones))
    cells = (
        F.struct(F.lit(tz).alias("tz"), hour_of_week("committed_at", tz).alias("cell"))
        for tz in time_zones
    )
    commit_cells = commits.select(F.inline(F.array(*cells)), F.lit(1).alias("count"))
    # Add a placeholder cell per time zone so that each has a grid even if there are no commits.
    placeholders = commits.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(time_zones)).alias("tz"), F.lit(0).alias("cell")
    )
    label = F.format_string("%s — %d commits", cell_label(), "count")
    return _build_full_grids(
        sum_by_keys(["tz", "cell"], commit_cells, placeholders), "tz"
    ).select("tz", "dow", "hour", "count", label.alias("label"), "intensity")


def heatmap_grid(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """Return all 168 cells with their tooltips."""
    return heatmap_grid_local_time(commits, [tz]).select(
        "dow", "hour", "count", "label"
    )


def heatmap_intensity(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """Return all 168 cells with their colour intensity, scaled to the maximum count."""
    return heatmap_grid_local_time(commits, [tz]).select(
        "dow", "hour", "count", "intensity"
    )


def repo_heatmap_grids(commits: DataFrame, tz: str = "UTC") -> DataFrame:
    """Return all 168 cells for each repo with commits, scaled to that repo's maximum count."""
    counts = commits.groupBy(
        "repo", hour_of_week("committed_at", tz).alias("cell")
    ).count()
    return _build_full_grids(counts, "repo")
