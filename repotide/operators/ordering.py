"""Ranks, row numbers and exact quantiles that never put a whole table or group in one task."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.arithmetic import ceil_div, floor_div
from repotide.functions.times import DAY
from repotide.sources.scratch import new_scratch_path, write_and_read

# Maps a group size to a 1-based rank within the group.
RankFunction = Callable[[Column], Column]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `position`.

    Spark applies the limit in each task before the shuffle, which keeps skewed groups small.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], path: str | None = None
) -> DataFrame:
    """Add a consecutive, 1-based global row number as `position`.

    Sorted rows are written to Parquet under `path` (a scratch directory by default), so file names
    follow the sort order. Each position is the row's index in its file, offset by the row count of
    all preceding files.
    """
    path = path or new_scratch_path(df.sparkSession, "numbered")
    sorted_df = write_and_read(df.orderBy(*order_by), path).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    partition_id = F.split("file_name", "-")[1].cast("int")
    cumulative_count = F.sum("count").over(Window.orderBy(partition_id, "file_name"))
    offsets = (
        sorted_df.groupBy("file_name")
        .count()
        .select("file_name", (cumulative_count - F.col("count")).alias("earlier_rows"))
    )
    position = F.col("earlier_rows") + F.col("row_index") + 1
    return sorted_df.join(offsets, "file_name").select(
        position.alias("position"), *df.columns
    )


def with_cumulative_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    band_width: int,
    near: Iterable[RankFunction] = (),
) -> DataFrame:
    """Add `group_size` and `below`, the number of rows in the group with a smaller value.

    `counts` has one row per group and integer `value_col`, with its frequency in `count`. Values
    are bucketed into bands: one window runs over a group's band totals, and another over the at
    most `band_width` values in each band. If `near` is given, only the bands containing those ranks
    are returned.
    """
    # A non-nullable band keeps both subplans over `counts` identical, so Spark reuses the shuffle.
    banded_counts = counts.withColumn(
        "band", F.coalesce(floor_div(value_col, band_width), F.lit(0))
    )
    running_window = Window.partitionBy(*keys).orderBy("band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = (
        banded_counts.groupBy(*keys, "band")
        .agg(F.sum("count").alias("in_band"))
        .withColumn(
            "below_band", F.sum("in_band").over(running_window) - F.col("in_band")
        )
        .withColumn("group_size", F.sum("in_band").over(group_window))
    )
    if rank_filters := [
        _contains_rank(rank_fn, "below_band", "in_band") for rank_fn in near
    ]:
        band_totals = band_totals.filter(F.greatest(F.lit(False), *rank_filters))
    band_running_count = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    count_below = F.col("below_band") + band_running_count - F.col("count")
    return banded_counts.join(band_totals, [*keys, "band"]).select(
        *counts.columns, count_below.alias("below"), "group_size"
    )


def _contains_rank(rank_fn: RankFunction, offset_col: str, size_col: str) -> Column:
    return (rank_fn(F.col("group_size")) - F.col(offset_col)).between(
        1, F.col(size_col)
    )


def seconds_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    seconds_col: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Return each group's `group_size` and the duration at each named rank, in ascending order.

    Bands are one day wide, so each window partition has at most one row per second of a day, or
    one row per day that the durations span.
    """
    counts = df.groupBy(*keys, seconds_col).count()
    rank_aggs = (
        F.max(
            F.when(_contains_rank(rank_fn, "below", "count"), F.col(seconds_col))
        ).alias(name)
        for name, rank_fn in ranks.items()
    )
    return (
        with_cumulative_counts(counts, keys, seconds_col, DAY, near=ranks.values())
        .groupBy(*keys)
        .agg(F.max("group_size").alias("group_size"), *rank_aggs)
    )


def percentile_rank(percent: int) -> RankFunction:
    """Return the rank function for a nearest-rank percentile (no interpolation)."""
    return lambda size: ceil_div(size * percent, 100)


def median_seconds(df: DataFrame, keys: Sequence[str], seconds_col: str) -> DataFrame:
    """Return `group_size` and the exact `median` per group; even sizes average the middle two."""
    median_ranks = {
        "lower": percentile_rank(50),
        "upper": lambda size: floor_div(size, 2) + 1,
    }
    return seconds_at_ranks(df, keys, seconds_col, median_ranks).select(
        *keys, "group_size", ((F.col("lower") + F.col("upper")) / 2).alias("median")
    )
