"""Data quality queries for the landing zone and the store."""

from pyspark.sql import DataFrame, SparkSession

from repotide.jobs import maintenance
from repotide.operators import landing_audit, normalize, provenance, reconcile
from repotide.plans.inputs import open_input_landing, open_input_tables
from repotide.schemas import COLLECTION_RUNS, COMMIT_PAGES, PAGE_TABLES, PULL_PAGES
from repotide.sources import pages
from repotide.sources.scratch import new_scratch_path


def quarantine_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine responses and records that cannot be loaded, and return them with the reason."""
    rejects = maintenance.quarantine(
        open_input_landing(spark, folder), new_scratch_path(spark, "quarantine")
    )
    return rejects.drop("raw_text", "file")


def collection_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize fetch successes and failures per run and repo, so gaps can be backfilled."""
    landing = open_input_landing(spark, folder)
    responses = {table: landing.read(table) for table in PAGE_TABLES}
    return landing_audit.collection_health(responses, landing.read(COLLECTION_RUNS))


def requests_to_retry(spark: SparkSession, folder: str) -> DataFrame:
    """List requests whose latest attempts all failed, and how many runs they have failed for."""
    landing = open_input_landing(spark, folder)
    return landing_audit.requests_to_retry(
        {table: landing.read(table) for table in PAGE_TABLES}
    )


def pull_request_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each pull request's version history, which the upsert does not retain."""
    path = new_scratch_path(spark, "pull-request-history")
    return maintenance.write_pull_request_history(
        open_input_landing(spark, folder), path
    )


def code_stats_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """List weekly line counts restated by a later run, to explain changes in historical churn."""
    landing = open_input_landing(spark, folder)
    raw_stats = pages.read_code_frequency(landing, landing.finished_runs())
    return landing_audit.code_stats_restatements(
        normalize.normalize_code_frequency(raw_stats),
        open_input_tables(spark, folder).weekly_code_stats,
    )


def commits_credited_elsewhere(spark: SparkSession, folder: str) -> DataFrame:
    """Count each repo's commits that are attributed to another repo by deduplication on SHA."""
    records = normalize.normalize_commits(
        pages.read_commits(open_input_landing(spark, folder))
    )
    return provenance.commits_credited_elsewhere(
        records, open_input_tables(spark, folder).commits
    )


def reconcile_store_with_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows missing from the store, no longer returned by the API, or with drifted values."""
    landing = open_input_landing(spark, folder)
    snapshot = open_input_tables(spark, folder)
    runs = landing.finished_runs()
    prs = reconcile.pull_request_findings(
        snapshot.pull_requests, landing.read(PULL_PAGES, runs), runs
    )
    commits = reconcile.commit_findings(
        snapshot.commits, landing.read(COMMIT_PAGES, runs), runs
    )
    return prs.unionByName(commits)


def store_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows that distort each repo's metrics; fail on duplicate keys or missing values."""
    return maintenance.audit(open_input_tables(spark, folder))
