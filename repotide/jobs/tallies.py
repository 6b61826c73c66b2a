"""Pre-aggregated review and commit counts, shared by the digests of one refresh."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.times import DAY, epoch_day
from repotide.operators.combine import sum_by_keys, union_by_name
from repotide.operators.volume import count_increments
from repotide.schemas import COMMITS, REVIEWS, Table
from repotide.sources.scratch import Workspace
from repotide.sources.store import Snapshot

# Column holding the number of stored rows that each row represents.
WEIGHT = "weight"


class DigestAggregates:
    """Cached aggregates of the append-only reviews and commits tables, used to build digests.

    Most of each table is in its base layer, which loads leave unchanged. That layer is aggregated
    once, saved to `workspace`, and recomputed only after the table has been rewritten.
    """

    def __init__(self, workspace: Workspace):
        self._work = workspace
        self._counted: dict[Table, tuple[list[str], DataFrame]] = {}

    def reviews(self, snapshot: Snapshot) -> DataFrame:
        """Return rows of `reviewer` and `WEIGHT`."""
        return self._weighted(snapshot, REVIEWS, "reviewer", F.col("reviewer"))

    def commits(self, snapshot: Snapshot) -> DataFrame:
        """Return rows of `committed_at`, truncated to the UTC day, and `WEIGHT`."""
        day = F.timestamp_seconds(epoch_day("committed_at").cast("bigint") * DAY)
        return self._weighted(snapshot, COMMITS, "committed_at", day)

    def _weighted(
        self, snapshot: Snapshot, table: Table, key_name: str, key_expr: Column
    ) -> DataFrame:
        def read_weighted_rows(folders: list[str]) -> DataFrame:
            df = replace(snapshot, layers={table.name: folders}).read(table)
            return count_increments(df.withColumn(key_name, key_expr), WEIGHT, key_name)

        paths = snapshot.paths(table.name)
        base_paths, delta_paths = paths[:1], paths[1:]
        cached_paths, counts = self._counted.get(table, (None, None))
        if cached_paths != base_paths:
            counts = self._work.save(
                sum_by_keys([key_name], read_weighted_rows(base_paths)),
                replacing=counts,
            )
            self._counted[table] = base_paths, counts
        return union_by_name(counts, read_weighted_rows(delta_paths))
