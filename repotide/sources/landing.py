"""The landing folder, where a fetcher writes raw API responses and run completion markers.

Each response type has its own table, stored as Parquet or as JSON Lines with one response per line:

    <landing>/pull_pages.json/run=<epoch seconds>/*.json
    <landing>/collection_runs.json/*.json

Partitioning by `run=` is optional and lets a load skip the files of other runs. The completion
marker is written last, so a run without one is still in progress or has failed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.schemas import COLLECTION_RUNS, Table
from repotide.scope import ALL_REPOS, Scope
from repotide.sources.files import FileSystemClient
from repotide.sources.store import empty_table
from repotide.sources.streams import file_stream, load_table

# Lookback windows for manual and scheduled runs.
MANUAL_LOOKBACK_DAYS = 90
SCHEDULED_LOOKBACK_DAYS = 30

_FORMATS = ("parquet", "json")
_RUN_FOLDER = "run"


@dataclass(frozen=True)
class Run:
    """A collection run's timestamp and lookback window in days (None for the full history)."""

    at: datetime
    lookback_days: int | None = MANUAL_LOOKBACK_DAYS

    def __post_init__(self) -> None:
        if self.at.tzinfo is None:
            raise ValueError("The time of a run needs a zone")

    @classmethod
    def from_id(cls, epoch_seconds: int, lookback_days: int | None) -> "Run":
        return cls(datetime.fromtimestamp(epoch_seconds, UTC), lookback_days)

    @property
    def id(self) -> int:
        """The run timestamp in epoch seconds."""
        return int(self.at.timestamp())


def runs_from_markers(markers_df: DataFrame) -> list[Run]:
    """Collect the runs in `markers_df`, oldest first. There is one marker per run, not per repo."""
    valid_df = markers_df.dropna(subset="run_at")
    rows = valid_df.select(F.unix_seconds("run_at"), "lookback_days").collect()
    return [Run.from_id(*run) for run in sorted(dict(rows).items())]


def in_runs(runs: Sequence[Run]) -> Column:
    """Return a filter for rows whose `run_at` matches one of `runs`."""
    return F.col("run_at").isin([F.timestamp_seconds(F.lit(run.id)) for run in runs])


class Landing:
    """Reads from and appends to a landing folder. Response reads are filtered to `scope`."""

    def __init__(self, spark: SparkSession, folder: str, scope: Scope = ALL_REPOS):
        self.spark = spark
        self.scope = scope
        self.folder = folder.rstrip("/")
        self._files = FileSystemClient(spark)

    def _path(self, table: Table, file_format: str) -> str:
        return f"{self.folder}/{table.name}.{file_format}"

    def _format(self, table: Table) -> str | None:
        return next(
            (fmt for fmt in _FORMATS if self._files.exists(self._path(table, fmt))),
            None,
        )

    def has(self, table: Table) -> bool:
        """Return whether `table` exists. Raise if the landing folder itself is missing."""
        if not self._files.exists(self.folder):
            raise FileNotFoundError(f"There is no landing folder at {self.folder}")
        return self._format(table) is not None

    def read(self, table: Table, runs: Sequence[Run] | None = None) -> DataFrame:
        """Read `table`, optionally filtered to `runs`."""
        return self.read_with_files(table, runs).drop("file")

    def read_with_files(
        self, table: Table, runs: Sequence[Run] | None = None
    ) -> DataFrame:
        """Read `table` like `read`, including each row's source file in a `file` column."""
        file_format = self.has(table) and self._format(table)
        paths = file_format and self._paths_of(runs, self._path(table, file_format))
        if not paths:
            return empty_table(self.spark, table).withColumn("file", F.lit(""))
        df = self._in_scope(load_table(self.spark.read, paths, table, file_format))
        return df if runs is None else df.filter(in_runs(runs))

    def _in_scope(self, df: DataFrame) -> DataFrame:
        return df.filter(self.scope.covers_response()) if "org" in df.columns else df

    def _paths_of(self, runs: Sequence[Run] | None, path: str) -> list[str]:
        """Return input paths, pruning other runs' partitions so their files are never listed."""
        if runs is None or not (
            run_partitions := self._files.names(path, f"{_RUN_FOLDER}=*")
        ):
            return [path]
        excluded = set(run_partitions) - {f"{_RUN_FOLDER}={run.id}" for run in runs}
        return [
            f"{path}/{name}" for name in self._files.names(path) if name not in excluded
        ]

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read `table` as a stream that picks up new files."""
        if not self.has(table):
            raise FileNotFoundError(f"{self.folder} has no {table.name} yet")
        file_format = self._format(table)
        path = self._path(table, file_format)
        return self._in_scope(
            file_stream(self.spark, path, table, file_format, files_per_batch)
        )

    def finished_runs(self) -> list[Run]:
        return runs_from_markers(self.read(COLLECTION_RUNS))

    def is_finished(self, run: Run) -> bool:
        return any(finished.id == run.id for finished in self.finished_runs())

    def latest_run(self) -> Run | None:
        return max(self.finished_runs(), key=lambda run: run.at, default=None)

    def save(self, table: Table, responses_df: DataFrame) -> None:
        """Append responses, partitioned by run. New tables default to JSON Lines."""
        file_format = self._format(table) or "json"
        df = responses_df.select(
            *table.columns, F.unix_seconds("run_at").alias(_RUN_FOLDER)
        )
        writer = df.write.format(file_format).partitionBy(_RUN_FOLDER).mode("append")
        writer.save(self._path(table, file_format))

    def mark_finished(self, run: Run) -> None:
        file_format = self._format(COLLECTION_RUNS) or "json"
        marker_df = self.spark.range(0, 1, numPartitions=1).select(
            F.timestamp_seconds(F.lit(run.id)).alias("run_at"),
            F.lit(run.lookback_days).cast("int").alias("lookback_days"),
        )
        writer = marker_df.write.format(file_format).mode("append")
        writer.save(self._path(COLLECTION_RUNS, file_format))
