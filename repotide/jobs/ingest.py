"""Ingest collection runs from a landing folder into the store.

The store records which runs were applied to each table in the same commit as the rows themselves.
Loads are therefore atomic and idempotent. A run can be loaded for one owner or repo first, and for
the others later.
"""

import logging
from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.concurrency import run_steps
from repotide.jobs.parts import (
    RunPart,
    get_applied_parts,
    in_parts,
    get_missing_parts,
    record_parts,
)
from repotide.jobs.tallies import WEIGHT, DigestAggregates
from repotide.memory import release_memory
from repotide.operators import merge, normalize
from repotide.operators.combine import union_by_name
from repotide.operators.landing_audit import get_rejected_entries
from repotide.operators.reports import run_digest
from repotide.schemas import (
    CODE_FREQUENCY_PAGES,
    COMMIT_PAGES,
    COMMITS,
    DIGESTS,
    DISTINCT_REVIEWS,
    PULL_PAGES,
    PULL_REQUESTS,
    REJECTS,
    REVIEW_PAGES,
    REVIEWS,
    STORE_TABLES,
    WEEKLY_CODE_STATS,
    Table,
)
from repotide.scope import ALL_REPOS, Scope
from repotide.sources.landing import Landing, Run
from repotide.sources.pages import is_record, page_entries
from repotide.sources.store import Snapshot, Store, Update, empty_table

logger = logging.getLogger(__name__)

# Maps each store table to the response type it is loaded from.
SOURCES = {
    PULL_REQUESTS: PULL_PAGES,
    COMMITS: COMMIT_PAGES,
    REVIEWS: REVIEW_PAGES,
    WEEKLY_CODE_STATS: CODE_FREQUENCY_PAGES,
}

_MERGE_FUNCTIONS = {
    PULL_REQUESTS: merge.pull_request_changes,
    COMMITS: merge.new_commits,
    WEEKLY_CODE_STATS: merge.weekly_stats_changes,
}

_EXCLUDED_COLUMNS = (
    "body",
    "status",
    "saved_at",
    "page_no",
    "attempt",
    "email",
    "login",
)

_DEDUPE_WATERMARK_KEY = "reviews_distinct_up_to"


class UnfinishedRunError(ValueError):
    """Raised when the run to load has no completion marker."""


class IncompleteRecordError(ValueError):
    """Raised when a strict load encounters an incomplete pull request."""


class Batch:
    """Records from a set of full or partial runs, prepared for merging.

    Inside a `with` block each response type is parsed once and cached for all tables that use it.
    """

    def __init__(self, landing: Landing, parts: Sequence[RunPart]):
        self._landing = landing
        self._parts = parts
        self._cache: dict[Table, DataFrame] | None = None

    def __enter__(self) -> "Batch":
        self._cache = {}
        return self

    def __exit__(self, *exc_info: object) -> None:
        for entries in self._cache.values():
            entries.unpersist()
        self._cache = None

    def checked(self, page_table: Table) -> DataFrame:
        """Validate and return all entries of one response type, including invalid ones."""
        if self._cache and page_table in self._cache:
            return self._cache[page_table]
        raw = page_entries(
            self._landing.read(page_table, [part.run for part in self._parts]),
            page_table,
        )
        entries = normalize.VALIDATORS[page_table](raw).drop(*_EXCLUDED_COLUMNS)
        if self._cache is not None:
            self._cache[page_table] = entries.persist()
        return entries

    def _lookback_days(self) -> Column:
        """Return the lookback window, in days, of each record's run."""
        days_col = F.lit(None).cast("int")
        for days in {part.run.lookback_days for part in self._parts} - {None}:
            parts = [part for part in self._parts if part.run.lookback_days == days]
            days_col = F.when(in_parts(parts), days).otherwise(days_col)
        return days_col

    def pull_requests(self) -> DataFrame:
        records = normalize.filter_valid(self.checked(PULL_PAGES))
        return normalize.recent_pull_requests(
            records, F.col("run_at"), self._lookback_days()
        )

    def counted_pull_requests(self) -> DataFrame:
        """Return pull requests with their review count in the same run, incomplete reviews included."""
        reviews = self.checked(REVIEW_PAGES).filter(is_record())
        return normalize.with_review_count(self.pull_requests(), reviews)

    def commits(self) -> DataFrame:
        records = normalize.filter_valid(self.checked(COMMIT_PAGES))
        return normalize.recent_commits(records, F.col("run_at"), self._lookback_days())

    def reviews(self) -> DataFrame:
        """Return reviews, regardless of date, for the pull requests retained from the same run."""
        records = normalize.filter_valid(self.checked(REVIEW_PAGES))
        return normalize.reviews_for_pull_requests(records, self.pull_requests())

    def weekly_code_stats(self) -> DataFrame:
        """Return all valid weekly line counts. The lookback window does not apply."""
        return normalize.filter_valid(self.checked(CODE_FREQUENCY_PAGES))

    def records_for(self, table: Table) -> DataFrame:
        return {
            PULL_REQUESTS: self.counted_pull_requests,
            COMMITS: self.commits,
            REVIEWS: self.reviews,
            WEEKLY_CODE_STATS: self.weekly_code_stats,
        }[table]()

    def require_complete_pull_requests(self) -> None:
        invalid_records = self.checked(PULL_PAGES).filter(
            is_record() & F.isnotnull("fault")
        )
        if first := invalid_records.orderBy("response_id", "position").first():
            raise IncompleteRecordError(
                f"{first.repo}: record {first.position} of response {first.response_id}"
                f" is incomplete ({first.fault})"
            )


def load_runs(
    landing: Landing,
    store: Store,
    runs: Sequence[Run],
    tables: Sequence[Table] = STORE_TABLES,
    dedupe_reviews: bool = False,
    strict: bool = False,
    digests: bool = False,
    tallies: DigestAggregates | None = None,
) -> Snapshot:
    """Merge unapplied `runs` into `tables`, within the landing's scope, and return the new snapshot.

    All runs are loaded in one pass and one commit, which is equivalent to applying them one by one,
    oldest first. With `digests`, each run has its own commit, which also logs the run's digest.
    Pass `tallies` to avoid recounting all stored reviews and commits for each digest.
    Invalid responses and incomplete records are written to the store's `rejects` table. With
    `strict`, an incomplete pull request fails the load instead.
    """
    for batch_runs in [[run] for run in runs] if digests and runs else [runs]:
        _load(
            landing,
            store.update(),
            batch_runs,
            tables,
            dedupe_reviews,
            strict,
            digests,
            tallies,
        )
        release_memory(landing.spark)
    return store.snapshot()


def _load(
    landing: Landing,
    update: Update,
    runs: Sequence[Run],
    tables: Sequence[Table],
    dedupe_reviews: bool,
    strict: bool,
    log_digest: bool,
    tallies: DigestAggregates | None,
) -> None:
    missing_parts = {
        table: get_missing_parts(update.before, table, runs, landing.scope)
        for table in tables
    }
    parts_to_merge = {
        table: [*new_parts, *_get_newer_applied_parts(update.before, table, new_parts)]
        for table, new_parts in missing_parts.items()
        if new_parts
        or (table == REVIEWS and dedupe_reviews and may_have_duplicate_reviews(update))
    }
    for table, new_parts in missing_parts.items():
        logger.info(
            "Runs new to %s: %s",
            table.name,
            [part.run.at.isoformat() for part in new_parts],
        )
    if not parts_to_merge:
        return

    with Batch(landing, list(dict.fromkeys(chain(*parts_to_merge.values())))) as batch:
        if strict:
            batch.require_complete_pull_requests()
        writes, rejects = [], []
        for table in parts_to_merge:
            records = batch.records_for(table).filter(in_parts(parts_to_merge[table]))
            entries = batch.checked(SOURCES[table]).filter(
                in_parts(missing_parts[table])
            )
            writes.append(partial(_merge_into, update, table, records, dedupe_reviews))
            rejects.append(get_rejected_entries(entries, SOURCES[table]))
            record_parts(update, table, missing_parts[table])
        run_steps(
            landing.spark,
            [*writes, partial(update.add, REJECTS, union_by_name(*rejects))],
        )
        if log_digest and (loaded_part := next(chain(*missing_parts.values()), None)):
            release_memory(landing.spark)
            _log_digest(update, batch, loaded_part, tallies)
    update.commit()


def _get_newer_applied_parts(
    snapshot: Snapshot, table: Table, parts: Sequence[RunPart]
) -> list[RunPart]:
    """Return the already applied parts that are newer than the oldest of `parts`.

    Reapplying them is safe for an upserted table, and stops late data from overwriting newer values.
    """
    if not table.upserted:
        return []
    oldest_run_at = min(part.run.at for part in parts)
    return [
        part
        for part in get_applied_parts(snapshot, table)
        if part.run.at > oldest_run_at
    ]


def _merge_into(
    update: Update, table: Table, records: DataFrame, dedupe_reviews: bool
) -> None:
    if table.key:
        update.add(table, _MERGE_FUNCTIONS[table](update.joinable(table), records))
    elif dedupe_reviews:
        _add_distinct_reviews(update, records)
    else:
        update.add(table, records)


def _add_distinct_reviews(update: Update, reviews: DataFrame) -> None:
    """Append new distinct reviews, rewriting the table only if it may contain duplicates."""
    if may_have_duplicate_reviews(update):
        distinct_reviews = merge.append_reviews(
            update.read(REVIEWS), reviews, dedupe=True
        )
        update.replace(DISTINCT_REVIEWS, distinct_reviews)
    else:
        existing_reviews = update.joinable(DISTINCT_REVIEWS)
        update.add(
            DISTINCT_REVIEWS, merge.new_distinct_reviews(existing_reviews, reviews)
        )
    mark_reviews_deduplicated(update)


def may_have_duplicate_reviews(update: Update) -> bool:
    return (
        update.before.facts.get(_DEDUPE_WATERMARK_KEY)
        not in update.layers(REVIEWS)[-1:]
    )


def mark_reviews_deduplicated(update: Update) -> None:
    """Set the deduplication watermark to the latest reviews layer. Later writes invalidate it."""
    update.record(**{_DEDUPE_WATERMARK_KEY: update.layers(REVIEWS)[-1]})


def build_digest(
    batch: Batch,
    parts: Sequence[RunPart],
    snapshot: Snapshot,
    tallies: DigestAggregates | None = None,
) -> DataFrame:
    """Summarize the records collected by `parts` and the store's key metrics after loading them."""
    collected = (
        df.filter(in_parts(parts)) for df in (batch.pull_requests(), batch.commits())
    )
    prs = snapshot.pull_requests
    if tallies is None:
        return run_digest(*collected, prs, snapshot.commits, snapshot.reviews)
    return run_digest(
        *collected, prs, tallies.commits(snapshot), tallies.reviews(snapshot), WEIGHT
    )


def _log_digest(
    update: Update, batch: Batch, part: RunPart, tallies: DigestAggregates | None
) -> None:
    snapshot = update.state()
    metadata = {"run_at": part.run.at, "version": snapshot.version, **vars(part.scope)}
    metadata_cols = {name: F.lit(value) for name, value in metadata.items()}
    update.add(
        DIGESTS,
        build_digest(batch, [part], snapshot, tallies).withColumns(metadata_cols),
    )


def read_digests(snapshot: Snapshot) -> DataFrame:
    """Read the digests of all runs that were loaded with `digests`."""
    has_digests = DIGESTS.name in snapshot.layers
    return (
        snapshot.read(DIGESTS) if has_digests else empty_table(snapshot.spark, DIGESTS)
    )


def ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    run: Run,
    dedupe_reviews: bool = False,
    strict: bool = False,
    scope: Scope = ALL_REPOS,
    digests: bool = False,
) -> Snapshot:
    """Load one run into all four store tables, creating the store if it does not exist.

    The run must have finished: it is loaded only once, so later responses would be lost.
    """
    source = Landing(spark, landing, scope)
    if not source.is_finished(run):
        raise UnfinishedRunError(
            f"{landing} has no marker for a run at {run.at.isoformat()}"
        )
    target = Store(spark, store).create()
    return load_runs(
        source, target, [run], STORE_TABLES, dedupe_reviews, strict, digests
    )


def backfill(
    spark: SparkSession,
    landing: str,
    store: str,
    tables: Sequence[Table] = STORE_TABLES,
    dedupe_reviews: bool = False,
    scope: Scope = ALL_REPOS,
) -> Snapshot:
    """Load all finished runs missing from `tables`, creating the store if it does not exist."""
    source = Landing(spark, landing, scope)
    runs = source.finished_runs()
    return load_runs(source, Store(spark, store).create(), runs, tables, dedupe_reviews)
