"""Ingestion and maintenance queries, each run on a new store built from the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.jobs import ingest, maintenance, publish
from repotide.operators import migration
from repotide.operators.combine import union_by_name
from repotide.operators.normalize import with_review_count
from repotide.operators.volume import store_totals
from repotide.plans.inputs import open_input_landing, open_input_tables
from repotide.schemas import (
    COLLECTION_RUNS,
    COMMITS,
    OLD_PULL_REQUESTS,
    OLD_REVIEWS,
    PULL_REQUESTS,
    REVIEWS,
    WEEKLY_CODE_STATS,
    Table,
)
from repotide.sources.scratch import Workspace, new_scratch_path
from repotide.sources.store import Snapshot, Store
from repotide.sources.streams import replay_stream
from repotide.streaming.refresh import AS_MARKED, ingest_incremental

_TIMESTAMP_COLUMNS = ("happened_at", "merged_at")
_DIGEST_COLUMNS = ("section", "position", "label", "value")


def _create_working_store(spark: SparkSession, folder: str) -> Store:
    return Store(spark, new_scratch_path(spark, "store")).create(
        seed=open_input_tables(spark, folder)
    )


def _read_old_tables(tables: Snapshot) -> dict[Table, DataFrame]:
    return {
        PULL_REQUESTS: tables.read(OLD_PULL_REQUESTS),
        REVIEWS: tables.read(OLD_REVIEWS),
    }


def _compute_totals(state: Snapshot) -> DataFrame:
    return store_totals(
        state.pull_requests, state.commits, state.reviews, state.weekly_code_stats
    )


def _sync_table(
    spark: SparkSession, folder: str, table: Table, dedupe: bool = False
) -> DataFrame:
    store = _create_working_store(spark, folder)
    return ingest.backfill(
        spark, folder, store.root, [table], dedupe_reviews=dedupe
    ).read(table)


def _align_for_union(table: Table, rows: DataFrame, **aliases: str) -> DataFrame:
    """Add `table_name` and common column aliases so the rows can be unioned with other tables."""
    common_cols = {alias: F.col(source_col) for alias, source_col in aliases.items()}
    return rows.withColumns({"table_name": F.lit(table.name), **common_cols})


def collect_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the earliest finished run as a single update and return per-repo table totals."""
    store = _create_working_store(spark, folder)
    for run in open_input_landing(spark, folder).finished_runs()[:1]:
        ingest.ingest(spark, folder, store.root, run)
    return _compute_totals(store.snapshot())


def collect_run_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the earliest finished run and return the digest of the updated store."""
    landing = open_input_landing(spark, folder)
    runs = landing.finished_runs()[:1]
    if not runs:
        return ingest.build_digest(
            ingest.Batch(landing, []), [], open_input_tables(spark, folder)
        )
    tables = (PULL_REQUESTS, COMMITS, REVIEWS)
    snapshot = ingest.load_runs(
        landing, _create_working_store(spark, folder), runs, tables, digests=True
    )
    return ingest.read_digests(snapshot).select(*_DIGEST_COLUMNS)


def collect_daily_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental refresh for all new run markers and return per-repo table totals."""
    store = _create_working_store(spark, folder)
    checkpoint_dir = new_scratch_path(spark, "progress")
    return _compute_totals(
        ingest_incremental(spark, folder, store.root, checkpoint_dir, AS_MARKED)
    )


def refresh_with_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the incremental refresh on a replayed marker stream and return each run's digest."""
    store = _create_working_store(spark, folder)
    checkpoint_dir = new_scratch_path(spark, "progress")
    with Workspace(spark, "markers") as workspace:
        markers = replay_stream(
            open_input_tables(spark, folder), COLLECTION_RUNS, 3, workspace
        )
        snapshot = ingest_incremental(
            spark,
            folder,
            store.root,
            checkpoint_dir,
            AS_MARKED,
            digests=True,
            markers=markers,
        )
    return ingest.read_digests(snapshot).select("run_at", *_DIGEST_COLUMNS)


def rebuild_store_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an empty store from all finished runs and return the union of its four tables."""
    snapshot = ingest.backfill(spark, folder, new_scratch_path(spark, "store"))

    def read_aligned(table: Table, item_col: str, **aliases: str) -> DataFrame:
        df = snapshot.read(table).withColumn("item", F.col(item_col).cast("string"))
        return _align_for_union(table, df, **aliases)

    return union_by_name(
        read_aligned(
            PULL_REQUESTS,
            "number",
            person="author",
            detail="title",
            happened_at="created_at",
        ),
        read_aligned(COMMITS, "sha", person="author", happened_at="committed_at"),
        read_aligned(
            REVIEWS,
            "pr_number",
            person="reviewer",
            detail="state",
            happened_at="submitted_at",
        ),
        read_aligned(WEEKLY_CODE_STATS, "week_ts"),
    ).select(
        "table_name",
        "repo",
        "item",
        "person",
        "detail",
        *_TIMESTAMP_COLUMNS,
        "additions",
        "deletions"
    )


def collect_and_publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load all finished runs, publish the seven reports as one edition, and return their JSON."""
    snapshot = ingest.backfill(spark, folder, _create_working_store(spark, folder).root)
    return publish.read_published_pages(
        publish.publish_reports(snapshot, new_scratch_path(spark, "site"))
    )


def sync_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert pull requests from all finished runs and return the table with review counts."""
    return _sync_table(spark, folder, PULL_REQUESTS)


def sync_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Insert commits with new SHAs from all finished runs and return the table."""
    return _sync_table(spark, folder, COMMITS)


def sync_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Append reviews from all finished runs and return the table, including duplicates."""
    return _sync_table(spark, folder, REVIEWS)


def sync_reviews_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """Merge and deduplicate reviews from all finished runs and return the table."""
    return _sync_table(spark, folder, REVIEWS, dedupe=True)


def sync_weekly_code_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert weekly line counts from all finished runs and return the table."""
    return _sync_table(spark, folder, WEEKLY_CODE_STATS)


def compact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the reviews table and report the amount of duplication per repo."""
    return maintenance.compact_reviews(_create_working_store(spark, folder))


def upgrade_old_store(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the legacy store to the current schemas and return each row with its legacy ID."""
    legacy_tables = _read_old_tables(open_input_tables(spark, folder))
    maintenance.upgrade_legacy_store(
        Store(spark, new_scratch_path(spark, "store")).create(), legacy_tables
    )

    prs, reviews = (
        migration.upgraded_rows(df, table) for table, df in legacy_tables.items()
    )
    migrated = union_by_name(
        _align_for_union(PULL_REQUESTS, prs, person="author", happened_at="created_at"),
        _align_for_union(
            REVIEWS,
            reviews,
            number="pr_number",
            person="reviewer",
            happened_at="submitted_at",
        ),
    )
    value_cols = (
        "repo",
        "number",
        "title",
        "person",
        "state",
        *_TIMESTAMP_COLUMNS,
        "review_count",
    )
    return migrated.select("table_name", F.col("id").alias("old_id"), *value_cols)


def merge_old_store(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the legacy store into the current one and return pull requests with their origin."""
    before = open_input_tables(spark, folder)
    legacy_tables = _read_old_tables(before)
    after = maintenance.merge_legacy_store(
        _create_working_store(spark, folder), legacy_tables
    )
    legacy_prs = migration.upgraded_rows(legacy_tables[PULL_REQUESTS], PULL_REQUESTS)
    prs_with_origin = migration.with_origin(
        after.pull_requests, before.pull_requests, legacy_prs
    )
    return with_review_count(prs_with_origin, after.reviews, "review_rows")
