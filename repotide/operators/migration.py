"""Migrate rows from legacy stores, which had string timestamps and no `author` or `state`."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.names import NO_AUTHOR
from repotide.functions.times import parse_time
from repotide.operators.merge import (
    IMMUTABLE_COLUMNS,
    UPDATABLE_COLUMNS,
    find_new_reviews,
)
from repotide.operators.turnaround import PR_KEY
from repotide.schemas import PULL_REQUESTS, Table

# Default values for columns that are missing or null in a legacy store.
DEFAULTS = {"author": NO_AUTHOR, "state": "", "review_count": 0}


def upgrade_schema(df: DataFrame, table: Table) -> DataFrame:
    """Upgrade `df` to the table's current schema, keeping any extra columns.

    Unparseable timestamps become null. Rows that are already current pass through unchanged.
    """
    source_types = dict(df.dtypes)
    upgrades = {}
    for name, dtype in table.types.items():
        if dtype == "timestamp" and source_types[name] == "string":
            upgrades[name] = parse_time(name)
        elif name in DEFAULTS:
            default = F.lit(DEFAULTS[name]).cast(dtype)
            upgrades[name] = (
                F.coalesce(name, default) if name in source_types else default
            )
    return df.withColumns(upgrades)


def _has_required_times(table: Table) -> Column:
    timestamp_columns = [
        name for name in table.required if table.types[name] == "timestamp"
    ]
    return reduce(and_, map(F.isnotnull, timestamp_columns), F.lit(True))


def upgraded_rows(legacy_df: DataFrame, table: Table) -> DataFrame:
    """Upgrade legacy rows and keep those whose required timestamps, if any, are valid."""
    return upgrade_schema(legacy_df, table).filter(_has_required_times(table))


def unreadable_rows(legacy_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that `upgraded_rows` rejects, with their original values as JSON."""
    upgraded = upgrade_schema(
        legacy_df.withColumn("original", F.to_json(F.struct("*"))), table
    )
    return upgraded.filter(~_has_required_times(table)).select(
        F.lit(table.name).alias("table_name"), "original"
    )


def older_pull_request_changes(current: DataFrame, older: DataFrame) -> DataFrame:
    """Return the rows to upsert when backfilling `current` with upgraded legacy pull requests.

    The usual merge strategy applies with the sides swapped: the legacy row came first, so it sets
    the title and creation time, and the current row supplies all other columns.
    """
    stored = current.select(
        *PR_KEY, F.struct(*IMMUTABLE_COLUMNS, *UPDATABLE_COLUMNS).alias("stored")
    )
    is_new = F.isnull("stored")
    is_unchanged = F.struct(*IMMUTABLE_COLUMNS) == F.struct(
        *(f"stored.{name}" for name in IMMUTABLE_COLUMNS)
    )
    latest_values = {
        name: F.when(is_new, F.col(name)).otherwise(F.col(f"stored.{name}"))
        for name in UPDATABLE_COLUMNS
    }
    changed = older.join(stored, PR_KEY, "left").filter(is_new | ~is_unchanged)
    return changed.withColumns(latest_values).select(*PULL_REQUESTS.columns)


def older_reviews_missing_from(current: DataFrame, older: DataFrame) -> DataFrame:
    """Return upgraded reviews missing from `current`, ignoring `state`, which legacy rows lacked."""
    return find_new_reviews(current, older, compared=["reviewer"])


def with_origin(merged: DataFrame, current: DataFrame, older: DataFrame) -> DataFrame:
    """Add an `origin` column naming each pull request's source store: 'old', 'current' or 'both'."""
    origin = (
        F.when(F.isnull("in_old"), "current")
        .when(F.isnull("in_current"), "old")
        .otherwise("both")
    )
    return (
        merged.join(
            current.select(*PR_KEY, F.lit(True).alias("in_current")), PR_KEY, "left"
        )
        .join(older.select(*PR_KEY, F.lit(True).alias("in_old")), PR_KEY, "left")
        .select(*merged.columns, origin.alias("origin"))
    )
