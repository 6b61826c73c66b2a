"""The command line: one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.functions.times import time_text
from repotide.jobs import ingest, maintenance, publish, publish_owners
from repotide.plans.catalog import QUERIES
from repotide.schemas import PULL_REQUESTS, REVIEWS, STORE_TABLES, Table
from repotide.scope import ALL_REPOS, Scope
from repotide.session import build_session
from repotide.sources.landing import (
    MANUAL_LOOKBACK_DAYS,
    SCHEDULED_LOOKBACK_DAYS,
    Landing,
    Run,
)
from repotide.sources.response_files import land_run
from repotide.sources.store import ConcurrentUpdateError, Snapshot, Store, open_tables
from repotide.streaming.refresh import AS_MARKED, ingest_incremental

_EXPECTED_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    ConcurrentUpdateError,
    ingest.UnfinishedRunError,
    ingest.IncompleteRecordError,
    maintenance.StoreIntegrityError,
)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    if instant.tzinfo is None:
        raise argparse.ArgumentTypeError("give a zone, as in 2026-01-05T08:00:00Z")
    return instant


def _lookback(text: str) -> int | str:
    return text if text == AS_MARKED else int(text)


def _print_version(state: Snapshot) -> None:
    print(f"{state.root} is at version {state.version}")


def _owner(text: str) -> Scope:
    return Scope(owner=text)


def _repo(text: str) -> Scope:
    return Scope(repo=text)


def _open_scoped_tables(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    return open_tables(spark, args.store).within(args.scope)


def _show_digests(before: Snapshot, after: Snapshot) -> None:
    """Print the digests that were logged between two states. Each has at most nine rows."""
    logged = ingest.read_digests(after).filter(F.col("version") > before.version)
    in_order = logged.orderBy("version", "section", "position").select(
        time_text("run_at"), "section", "label", "value"
    )
    for (run, section), rows in groupby(in_order.collect(), key=lambda row: row[:2]):
        figures = ", ".join(f"{row.label} {row.value:.15g}".strip() for row in rows)
        print(f"{run} {section}: {figures}")
    _print_version(after)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack one run's single-response files into the landing folder and mark it as finished."""
    land_run(args.files, Landing(spark, args.landing), Run(args.run, args.days))


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one run into the store and show its digest."""
    before = Store(spark, args.store).create().snapshot()
    run = Run(args.run, args.days)
    options = (args.dedupe_reviews, args.strict, args.scope)
    after = ingest.ingest(spark, args.landing, args.store, run, *options, digests=True)
    _show_digests(before, after)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the runs that have finished since the last refresh, and show their digests."""
    before = Store(spark, args.store).create().snapshot()
    folders = args.landing, args.store, args.progress
    options = args.days, args.dedupe_reviews, args.scope
    _show_digests(before, ingest_incremental(spark, *folders, *options, digests=True))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every finished run that the store lacks, each with its own lookback."""
    options = {"dedupe_reviews": args.dedupe_reviews, "scope": args.scope}
    _print_version(ingest.backfill(spark, args.landing, args.store, **options))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the seven JSON reports as a new edition."""
    edition = publish.publish_reports(
        _open_scoped_tables(spark, args), args.site, args.tz
    )
    for report in publish.REPORTS:
        print(report.name, *edition.paths(report.name))


def _publish_owners(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every owner's own seven reports as a new edition."""
    _print_version(
        publish_owners.publish_owner_reports(
            _open_scoped_tables(spark, args), args.site, args.tz
        )
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard's panels as JSON."""
    publish.write_dashboard(_open_scoped_tables(spark, args), args.output, args.tz)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write out all that cannot be loaded, and count it by reason."""
    rejects = maintenance.quarantine(Landing(spark, args.landing), args.output)
    rejects.groupBy("source", "reason").count().orderBy("source", "reason").show(
        50, truncate=False
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Verify the store, and count the rows that distort reports."""
    issues = maintenance.audit(open_tables(spark, args.store))
    issues.groupBy("issue").sum("affected").orderBy("issue").show(truncate=False)


def _compact_reviews(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the reviews without repeats."""
    inflation = maintenance.compact_reviews(Store(spark, args.store))
    inflation.groupBy().sum("rows_before", "rows_after").show()


def _tidy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge and bucket the folders of each table, and list those that can be deleted."""
    store = Store(spark, args.store)
    maintenance.compact_tables(store)
    for folder in store.unused_folders(args.keep_versions):
        print(folder)


def _read_legacy_tables(spark: SparkSession, folder: str) -> dict[Table, DataFrame]:
    """Older stores differ in their columns, so these tables are read with their files' own."""
    export = open_tables(spark, folder)
    names = {
        t: f"old_{t.name}" for t in STORE_TABLES if f"old_{t.name}" in export.layers
    }
    if not {PULL_REQUESTS, REVIEWS} <= set(names):
        raise FileNotFoundError(
            f"{folder} needs old_pull_requests.parquet and old_reviews.parquet"
        )
    return {
        table: spark.read.parquet(*export.paths(name)) for table, name in names.items()
    }


def _upgrade(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make a new store from an older one, exported as old_<table>.parquet."""
    store = Store(spark, args.store)
    old = _read_legacy_tables(spark, args.old)
    if store.exists():
        raise FileExistsError(
            f"There is a store at {args.store} already; use merge-old"
        )
    _print_version(maintenance.upgrade_legacy_store(store.create(), old))


def _merge_old(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the pull requests and reviews of such an export into an existing store."""
    _print_version(
        maintenance.merge_legacy_store(
            Store(spark, args.store), _read_legacy_tables(spark, args.old)
        )
    )


def _create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a store, either empty or on top of exported tables, which must stay where they are."""
    seed = open_tables(spark, args.seed) if args.seed else None
    _print_version(Store(spark, args.store).create(seed=seed).snapshot())


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and write its result as Parquet or show the first rows."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "repotide", description="Engineering metrics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(job: Callable, *folders: str) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        subparser.set_defaults(job=job)
        for folder in folders:
            subparser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return subparser

    command(_create, "store").add_argument("--seed", metavar="FOLDER")
    collect = command(_collect, "landing", "store")
    for one_run in (collect, command(_land, "files", "landing")):
        one_run.add_argument(
            "--run", type=_instant, required=True, help="when the run took place"
        )
        one_run.add_argument(
            "--days", type=int, default=MANUAL_LOOKBACK_DAYS, help="its lookback"
        )
    collect.add_argument(
        "--strict", action="store_true", help="fail on incomplete pull requests"
    )
    refresh = command(_refresh, "landing", "store", "progress")
    refresh.add_argument(
        "--days",
        type=_lookback,
        default=SCHEDULED_LOOKBACK_DAYS,
        help=f"the lookback, or '{AS_MARKED}' for that of each run's marker",
    )
    loads = collect, refresh, command(_backfill, "landing", "store")
    for load in loads:
        load.add_argument(
            "--dedupe-reviews", action="store_true", help="keep one of each review"
        )
    reports = [command(job, "store", "site") for job in (_publish, _publish_owners)]
    reports.append(command(_dashboard, "store", "output"))
    for report in reports:
        report.add_argument("--tz", default="UTC", help="the time zone of the heatmap")
    for scoped in (*loads, *reports):
        choice = scoped.add_mutually_exclusive_group()
        choice.add_argument("--owner", dest="scope", type=_owner, metavar="OWNER")
        choice.add_argument("--repo", dest="scope", type=_repo, metavar="OWNER/NAME")
        scoped.set_defaults(scope=ALL_REPOS)
    command(_quarantine, "landing", "output")
    command(_audit, "store")
    command(_compact_reviews, "store")
    command(_tidy, "store").add_argument(
        "--keep-versions", type=int, default=7, metavar="N"
    )
    command(_upgrade, "old", "store")
    command(_merge_old, "old", "store")
    query = command(_query, "tables")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--output", metavar="FOLDER")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("repotide").setLevel(logging.INFO)
    try:
        args.job(build_session(), args)
    except _EXPECTED_ERRORS as error:
        parser.exit(1, f"repotide: {error}\n")
