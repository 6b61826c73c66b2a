"""Scheduled incremental refresh of the store."""

from dataclasses import astuple, replace
from functools import partial
from hashlib import sha256
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from repotide.jobs.ingest import load_runs
from repotide.jobs.tallies import DigestAggregates
from repotide.schemas import COLLECTION_RUNS
from repotide.scope import ALL_REPOS, Scope
from repotide.sources.landing import (
    SCHEDULED_LOOKBACK_DAYS,
    Landing,
    Run,
    runs_from_markers,
)
from repotide.sources.scratch import Workspace
from repotide.sources.store import Snapshot, Store

# Sentinel for `lookback_days`: use the lookback recorded in each run's marker.
AS_MARKED = "marked"


def get_runs_to_ingest(landing: Landing, markers: DataFrame) -> list[Run]:
    """Return all finished runs up to the latest run in `markers`, oldest first.

    A file stream can deliver markers out of order. Including older runs keeps ingestion in
    chronological order.
    """
    batch_runs = runs_from_markers(markers)
    return [
        run
        for run in landing.finished_runs()
        if batch_runs and run.at <= batch_runs[-1].at
    ]


def ingest_incremental(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    checkpoint_path: str,
    lookback_days: int | Literal["marked"] | None = SCHEDULED_LOOKBACK_DAYS,
    dedupe_reviews: bool = False,
    scope: Scope = ALL_REPOS,
    digests: bool = False,
    markers: DataFrame | None = None,
) -> Snapshot:
    """Ingest the runs finished since the last call with this `checkpoint_path`, then stop.

    Markers are streamed instead of responses because a pull request and its reviews must be loaded
    together. The store tracks ingested runs, so loading is idempotent: neither a replayed batch nor
    a lost checkpoint duplicates rows or logged `digests`. Each `scope` has its own checkpoint. Pass
    `markers` to override the landing zone's marker stream.
    """
    source = Landing(spark, landing_path, scope)
    target = Store(spark, store_path).create()

    def ingest_batch(
        aggregates: DigestAggregates, batch_df: DataFrame, batch_id: int
    ) -> None:
        runs = get_runs_to_ingest(source, batch_df)
        if lookback_days != AS_MARKED:
            runs = [replace(run, lookback_days=lookback_days) for run in runs]
        load_runs(
            source,
            target,
            runs,
            dedupe_reviews=dedupe_reviews,
            digests=digests,
            tallies=aggregates,
        )

    if scope != ALL_REPOS:
        checkpoint_path = f"{checkpoint_path}/scope-{sha256(repr(astuple(scope)).encode()).hexdigest()[:16]}"
    if source.has(COLLECTION_RUNS):
        if markers is None:
            markers = source.stream(
                COLLECTION_RUNS, files_per_batch=1 if digests else None
            )
        with Workspace(spark, "tallies") as workspace:
            writer = markers.writeStream.foreachBatch(
                partial(ingest_batch, DigestAggregates(workspace))
            )
            writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint_path
            ).awaitTermination()
    return target.snapshot()
