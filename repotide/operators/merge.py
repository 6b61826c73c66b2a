"""Merge collected records into the four stored tables, each with its own merge strategy.

A batch has a table's columns plus `ARRIVAL_ORDER`, which orders its records; stored rows precede
all batch records. Each strategy has two variants. One returns only the rows to write and is used
by the store. The other returns the full merged table, for callers that manage their own storage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.operators.combine import join_summary, disable_broadcast
from repotide.operators.turnaround import review_epoch_seconds
from repotide.schemas import (
    ARRIVAL_ORDER,
    COMMITS,
    PULL_REQUESTS,
    REVIEWS,
    WEEKLY_CODE_STATS,
    Table,
)

# Immutable columns come from a pull request's first version, and updatable ones from its latest.
IMMUTABLE_COLUMNS = ("title", "created_at")
UPDATABLE_COLUMNS = ("author", "merged_at", "review_count")


def latest_pull_requests(batch: DataFrame) -> DataFrame:
    """Deduplicate pull requests, with each one's latest arrival and record count (`sightings`)."""
    arrival_order = F.struct(*ARRIVAL_ORDER)
    update_columns = [column for column in UPDATABLE_COLUMNS if column in batch.columns]
    return (
        batch.groupBy(*PULL_REQUESTS.key)
        .agg(
            F.min_by(F.struct(*IMMUTABLE_COLUMNS), arrival_order).alias("first"),
            F.max(F.struct(*ARRIVAL_ORDER, *update_columns)).alias("last"),
            F.count("*").alias("sightings"),
        )
        .select(*PULL_REQUESTS.key, "first.*", "last.*", "sightings")
    )


def first_commits(batch: DataFrame) -> DataFrame:
    """Return the first record for each SHA across all repos."""
    first_record = F.min(F.struct(*ARRIVAL_ORDER, "repo", "author", "committed_at"))
    return (
        batch.groupBy("sha").agg(first_record.alias("first")).select("sha", "first.*")
    )


def latest_weekly_stats(batch: DataFrame) -> DataFrame:
    """Return the latest record for each repo and week."""
    key = WEEKLY_CODE_STATS.key
    latest_record = F.max(F.struct(*ARRIVAL_ORDER, "additions", "deletions"))
    return batch.groupBy(*key).agg(latest_record.alias("last")).select(*key, "last.*")


def _find_changed_rows(
    current: DataFrame, latest: DataFrame, table: Table, compared: Sequence[str]
) -> DataFrame:
    """Return rows of `latest` that are new or differ in `compared`, each with its `stored` row."""
    value_columns = [column for column in table.columns if column not in table.key]
    stored = disable_broadcast(
        current.select(*table.key, F.struct(*value_columns).alias("stored"))
    )
    is_unchanged = F.struct(*compared) == F.struct(
        *(f"stored.{column}" for column in compared)
    )
    return latest.join(stored, list(table.key), "left").filter(
        F.isnull("stored") | ~is_unchanged
    )


def pull_request_changes(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the new or changed pull requests to upsert, preserving stored immutable columns."""
    changed = _find_changed_rows(
        current, latest_pull_requests(batch), PULL_REQUESTS, UPDATABLE_COLUMNS
    )
    immutable_values = {
        column: F.coalesce(f"stored.{column}", column) for column in IMMUTABLE_COLUMNS
    }
    return changed.withColumns(immutable_values).select(*PULL_REQUESTS.columns)


def new_commits(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Return commits whose SHA is not stored for any repo, so one shared with a fork counts once."""
    return (
        first_commits(batch).join(current, "sha", "left_anti").select(*COMMITS.columns)
    )


def find_new_reviews(
    current: DataFrame, batch: DataFrame, compared: Sequence[str]
) -> DataFrame:
    """Return reviews with no stored match on pull request, timestamp and the `compared` columns."""
    join_keys = ["repo", "pr_number", "second", *compared]
    stored_keys = (
        current.withColumn("second", review_epoch_seconds())
        .select(*join_keys)
        .distinct()
    )
    new_reviews = join_summary(
        batch.withColumn("second", review_epoch_seconds()),
        stored_keys,
        join_keys,
        "left_anti",
    )
    return new_reviews.select(*REVIEWS.columns)


def new_distinct_reviews(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the distinct reviews that are missing from a deduplicated table.

    Null timestamps are matched separately, so the join is on plain columns and can use bucketing.
    """
    # `distinct` would hash the columns in a different order from the table's bucketing.
    batch = batch.groupBy(*REVIEWS.columns).count().drop("count")
    is_undated = F.isnull("submitted_at")
    new_dated = batch.filter(~is_undated).join(current, REVIEWS.columns, "left_anti")
    return new_dated.unionByName(
        batch.filter(is_undated).subtract(current.filter(is_undated))
    )


def weekly_stats_changes(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the new or restated weekly stats to upsert."""
    latest = latest_weekly_stats(batch)
    count_columns = ("additions", "deletions")
    return _find_changed_rows(current, latest, WEEKLY_CODE_STATS, count_columns).select(
        *WEEKLY_CODE_STATS.columns
    )


def _upsert(current: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    unchanged = current.join(disable_broadcast(changes), list(table.key), "left_anti")
    return unchanged.select(*table.columns).unionByName(changes)


def upsert_pull_requests(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert PRs, keeping the first title and creation time and otherwise the latest, even nulls."""
    return _upsert(current, pull_request_changes(current, batch), PULL_REQUESTS)


def insert_new_commits(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert commits with new SHAs. Existing rows are never updated."""
    return current.unionByName(new_commits(current, batch))


def append_reviews(
    current: DataFrame, batch: DataFrame, dedupe: bool = False
) -> DataFrame:
    """Append all reviews. Overlapping runs produce duplicates unless `dedupe` is set."""
    reviews = current.unionByName(batch.select(*REVIEWS.columns))
    return reviews.distinct() if dedupe else reviews


def upsert_weekly_stats(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert weekly stats, taking both counts from the latest record for each repo and week."""
    return _upsert(current, weekly_stats_changes(current, batch), WEEKLY_CODE_STATS)
