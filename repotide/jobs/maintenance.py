"""Jobs that validate, compact and migrate a store, and export records that a load would discard."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from repotide.concurrency import run_concurrently
from repotide.jobs.ingest import may_have_duplicate_reviews, mark_reviews_deduplicated
from repotide.operators import landing_audit, migration, store_audit
from repotide.operators.combine import union_by_name
from repotide.operators.normalize import normalize_pull_requests
from repotide.schemas import (
    DIGESTS,
    DISTINCT_REVIEWS,
    PAGE_TABLES,
    PULL_REQUESTS,
    REJECTS,
    REVIEWS,
    STORE_TABLES,
    UNREADABLE_ROWS,
    Table,
)
from repotide.sources.landing import Landing
from repotide.sources.pages import read_pull_requests
from repotide.sources.scratch import materialize, write_and_read
from repotide.sources.store import Snapshot, Store, Update


class StoreIntegrityError(ValueError):
    """Raised when a store table has a duplicate key or is missing a required value."""


def verify(snapshot: Snapshot) -> None:
    """Raise if a unique key or not-null constraint is violated. Parquet enforces neither."""
    checks = union_by_name(
        *(
            store_audit.find_constraint_violations(snapshot.read(table), table)
            for table in STORE_TABLES
        )
    )
    # Safe to collect: at most one row per column of the four tables.
    if violations := sorted(checks.collect()):
        raise StoreIntegrityError(
            "; ".join(
                f"{table}: {rule} in {row_count} rows"
                for table, rule, row_count in violations
            )
        )


def audit(snapshot: Snapshot) -> DataFrame:
    """Verify the store, then count per repo the rows that are valid but distort reports."""
    verify(snapshot)
    return store_audit.count_quality_issues(
        *(snapshot.read(table) for table in STORE_TABLES)
    )


def compact_reviews(store: Store) -> DataFrame:
    """Deduplicate the reviews table and compare each repo's row counts before and after."""
    update = store.update()
    copy_counts = materialize(
        store_audit.count_review_copies(update.before.reviews), "review-copies"
    )
    distinct_reviews = update.replace(DISTINCT_REVIEWS, copy_counts)
    mark_reviews_deduplicated(update)
    update.commit()
    return store_audit.review_inflation(copy_counts, distinct_reviews)


def compact_tables(store: Store) -> Snapshot:
    """Compact each keyed table into one bucketed folder, and merge the other tables' small folders.

    Loads do this automatically once enough has changed. Running it early helps before heavy querying.
    """
    update = store.update()
    is_deduplicated = not may_have_duplicate_reviews(update)
    tables = [
        DISTINCT_REVIEWS if is_deduplicated and table == REVIEWS else table
        for table in STORE_TABLES
    ]
    steps = [
        partial(update.compact if table.key else update.merge_layers, table)
        for table in (*tables, REJECTS, DIGESTS)
        if update.layers(table)
    ]
    run_concurrently(store.spark, steps)
    if is_deduplicated:
        mark_reviews_deduplicated(update)
    return (
        update.before
        if update.state().layers == update.before.layers
        else update.commit()
    )


def upgrade_legacy_store(
    store: Store, old_tables: Mapping[Table, DataFrame]
) -> Snapshot:
    """Migrate legacy tables to the current schemas and overwrite the matching tables in `store`."""
    update = store.update()
    writes = [
        partial(
            update.replace,
            table,
            migration.upgraded_rows(legacy_df, table).select(*table.columns),
        )
        for table, legacy_df in old_tables.items()
    ]
    run_concurrently(
        store.spark, [*writes, partial(_quarantine_unreadable_rows, update, old_tables)]
    )
    return update.commit()


def merge_legacy_store(store: Store, old_tables: Mapping[Table, DataFrame]) -> Snapshot:
    """Idempotently merge a legacy store's pull requests and reviews into `store`."""
    update = store.update()
    merge_functions = {
        PULL_REQUESTS: migration.older_pull_request_changes,
        REVIEWS: migration.older_reviews_missing_from,
    }

    def merge_table(table: Table) -> None:
        upgraded_df = migration.upgraded_rows(old_tables[table], table)
        update.add(
            table, merge_functions[table](update.before.read(table), upgraded_df)
        )

    writes = [partial(merge_table, table) for table in merge_functions]
    run_concurrently(
        store.spark, [*writes, partial(_quarantine_unreadable_rows, update, old_tables)]
    )
    return update.commit()


def _quarantine_unreadable_rows(
    update: Update, old_tables: Mapping[Table, DataFrame]
) -> None:
    unreadable = (
        migration.unreadable_rows(legacy_df, table)
        for table, legacy_df in old_tables.items()
    )
    update.replace(UNREADABLE_ROWS, union_by_name(*unreadable))


def quarantine(landing: Landing, path: str) -> DataFrame:
    """Write all rejected entries, with their raw text and reason, to the new folder `path`."""
    responses = {
        page_table: landing.read_with_files(page_table) for page_table in PAGE_TABLES
    }
    return write_and_read(landing_audit.rejects_with_text(responses), path)


def write_pull_request_history(landing: Landing, path: str) -> DataFrame:
    """Write every pull request version collected by finished runs to the new folder `path`."""
    records = normalize_pull_requests(
        read_pull_requests(landing, landing.finished_runs())
    )
    return write_and_read(
        landing_audit.pull_request_history(records.filter("complete")), path
    )
