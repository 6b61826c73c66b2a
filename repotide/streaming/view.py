"""Base class for materialized views maintained incrementally from streams."""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repotide.schemas import Table
from repotide.sources.files import FileSystemClient
from repotide.sources.scratch import Workspace
from repotide.sources.store import Snapshot, Store, Update
from repotide.sources.streams import replay_stream


class LiveView(ABC):
    """A materialized view over one or more streams, with one commit per micro-batch.

    Each batch writes only its changed rows and commits them atomically with its batch ID. On
    restart, the last batch is skipped if already committed and reapplied otherwise. There are no
    watermarks because data of any age can be corrected, so late rows are never dropped.
    """

    # Input stream schemas, the output table, and the state tables needed to maintain it.
    inputs: ClassVar[tuple[Table, ...]]
    output: ClassVar[Table]
    state: ClassVar[tuple[Table, ...]] = ()
    output_mode: ClassVar[str] = "append"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: Snapshot | None = None,
        **settings: Any,
    ):
        """Open the view at `path`, initializing a new one from same-named tables in `seed`."""
        self.store = Store(spark, path).create((self.output, *self.state), seed)
        update = self.store.update()
        settings = {"view": type(self).__name__, **settings}
        if "settings" not in update.before.facts:
            self.initialize(update)
            update.record(settings=settings)
            update.commit()
        elif (stored_settings := update.before.facts["settings"]) != settings:
            raise ValueError(
                f"{path} was started with {stored_settings}, not {settings}"
            )

    def initialize(self, update: Update) -> None:
        """Compute the view's initial contents before the first batch."""

    @abstractmethod
    def events(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, update: Update, workspace: Workspace) -> None:
        """Write one micro-batch's changes, materializing reused DataFrames in `workspace`."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else `availableNow`."""
        checkpoint_path = f"{self.store.root}/_progress"
        has_run = "batch_id" in self.store.snapshot().facts
        if has_run and not FileSystemClient(self.store.spark).exists(checkpoint_path):
            raise FileNotFoundError(
                f"Without {checkpoint_path}, the view cannot tell which input is new"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.events(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return writer.foreachBatch(self._commit).start(
            checkpointLocation=checkpoint_path
        )

    def refresh(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def replay(self, snapshot: Snapshot, batches: int = 3) -> DataFrame:
        """Backfill the view by replaying `snapshot` in micro-batches, and return the result."""
        with Workspace(snapshot.spark, "replay") as workspace:
            return self.refresh(
                *(replay_stream(snapshot, t, batches, workspace) for t in self.inputs)
            )

    def result(self) -> DataFrame:
        return self.store.snapshot().read(self.output)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        update = self.store.update()
        if batch_id > update.before.facts.get("batch_id", -1):
            with Workspace(self.store.spark, "batch") as workspace:
                self.apply(batch_df, update, workspace)
            update.record(batch_id=batch_id)
            update.commit()
        else:
            # Spark's state store only advances if the replayed batch is evaluated.
            batch_df.write.format("noop").mode("append").save()


def accumulate(update: Update, table: Table, deltas_df: DataFrame) -> DataFrame:
    """Return updated totals by adding each delta row to the values stored in `table` for its key."""
    existing_df = update.joinable(table)
    metrics = [
        name
        for name in table.columns
        if name in deltas_df.columns and name not in table.key
    ]
    previous_df = existing_df.select(*table.key, F.struct(*metrics).alias("so_far"))
    totals = {
        name: F.col(name) + F.coalesce(f"so_far.{name}", F.lit(0)) for name in metrics
    }
    return (
        deltas_df.join(previous_df, list(table.key), "left")
        .withColumns(totals)
        .drop("so_far")
    )
