"""Skew-tolerant union, aggregation and join helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.arithmetic import total


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union DataFrames and sum each non-key column by `keys`, using 0 where a key has no values.

    This replaces a chain of full outer joins with a single shuffle. Map-side partial aggregation
    means a hot key costs no more than any other.
    """
    combined = union_by_name(*dfs)
    sums = [
        total(column).alias(column) for column in combined.columns if column not in keys
    ]
    return combined.groupBy(*keys).agg(*sums)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint that the next join of `df` should use sort-merge, so that neither side is broadcast.

    Spark broadcasts a table whose files are small, which collects all its rows on the driver.
    Parquet can compress repetitive rows to about a byte each, so small files may hold millions.
    A sort-merge join spills instead, and still supports bucketing and skew join optimization.
    """
    return df.hint("merge")


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be skewed on `keys`, to a `summary` aggregated by the same keys.

    In a plain join Spark would reuse the summary's partitioning, but it splits skewed partitions
    only when both sides come directly from a shuffle. An extra hash join key forces that shuffle.
    """
    df, summary = (
        side.withColumn("key_hash", F.xxhash64(*keys)) for side in (df, summary)
    )
    return df.join(summary, ["key_hash", *keys], how).drop("key_hash")
