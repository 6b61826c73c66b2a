"""Versioned Parquet tables with atomic multi-table commits.

An update only writes new directories, then publishes a small manifest listing the directories
(layers) of each table. Readers use the latest manifest, so they never see a partial update, and a
failed update leaves only unreferenced directories behind.

    <root>/_versions/0000000007.json
    <root>/pull_requests/<unique name>/part-*.parquet

Writes are incremental: an append adds a layer of new rows, and an upsert adds a delta layer whose
rows supersede older rows with the same key (merge-on-read). All layers of a large keyed table use
the same bucketing, so the table is not shuffled when it is read or joined with a batch.
"""

import json
import logging
import math
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotide.operators.combine import disable_broadcast
from repotide.schemas import (
    COMMITS,
    PULL_REQUESTS,
    REVIEWS,
    STORE_TABLES,
    WEEKLY_CODE_STATS,
    Table,
)
from repotide.scope import ALL_REPOS, Scope
from repotide.sources.buckets import read_bucketed, union_bucketed, write_bucketed
from repotide.sources.files import FileSystemClient

# Tombstone column: upserting a row with this set to true deletes its key.
RETRACTED = "retracted"

# Limit the number of layers per table to bound read cost. Above the limit, the delta layers are
# merged together, or into the base layer if they exceed this fraction of its size.
MAX_LAYERS = 8
MAX_CHANGED_SHARE = 0.1

# A keyed table larger than this is bucketed by the first update that needs it.
LARGE_TABLE_BYTES = 256 * 2**20
MAX_BUCKET_BYTES = 2**30

# A restated table is bucketed once each bucket file would be much larger than its Parquet footer.
MIN_BUCKET_BYTES = 16 * 2**10

_VERSIONS = "_versions"
_BUCKETS_IN_NAME = re.compile(r"/\d{10}-[0-9a-f]{12}-buckets(\d+)$")

logger = logging.getLogger(__name__)


class MissingStoreError(FileNotFoundError):
    """There is no store at the given place, or it lacks the table that was asked for."""


class ConcurrentUpdateError(RuntimeError):
    """Another writer published a version while this update was being prepared."""


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of a set of tables and its metadata (`facts`)."""

    spark: SparkSession
    root: str
    layers: dict[str, list[str]]
    facts: dict[str, Any] = field(default_factory=dict)
    version: int = 0
    scope: Scope = ALL_REPOS

    def paths(self, table_name: str) -> list[str]:
        """Return the table's file or directory paths, oldest first."""
        if table_name not in self.layers:
            raise MissingStoreError(f"{self.root} has no table {table_name}")
        return [
            path if ":/" in path else f"{self.root}/{path}"
            for path in self.layers[table_name]
        ]

    def within(self, scope: Scope) -> "Snapshot":
        """Return a copy of this snapshot filtered to the repos in `scope`."""
        return replace(self, scope=scope)

    def buckets(self, table: Table) -> int | None:
        """Return the bucket count shared by all layers of a keyed table, or None."""
        matches = [_BUCKETS_IN_NAME.search(path) for path in self.paths(table.name)]
        bucket_counts = {match and int(match[1]) for match in matches}
        return bucket_counts.pop() if table.key and len(bucket_counts) == 1 else None

    def read(self, table: Table) -> DataFrame:
        """Read the table, filtered to this snapshot's scope."""
        df = self._all_rows(table)
        return (
            df
            if self.scope == ALL_REPOS
            else df.filter(self.scope.covers(F.col("repo")))
        )

    def _all_rows(self, table: Table) -> DataFrame:
        paths = self.paths(table.name)
        if not paths:
            return empty_table(self.spark, table)
        if not table.upserted or len(paths) == 1:
            return self._scan(table, paths, table.ddl)
        base_df = self._scan(table, paths[:1], table.ddl)
        changes_df = self.changes(table)
        if table.restated and self.buckets(table):
            return _merge_changes_single_pass(base_df, changes_df, table.key)
        unchanged_df = base_df.join(
            disable_broadcast(changes_df), list(table.key), "anti"
        )
        upserts_df = changes_df.filter(~F.col(RETRACTED)).drop(RETRACTED)
        return union_bucketed([unchanged_df, upserts_df], table.key)

    def _scan(self, table: Table, paths: Sequence[str], ddl: str) -> DataFrame:
        if not (buckets := self.buckets(table)):
            return self.spark.read.schema(ddl).parquet(*paths)
        scans = (
            read_bucketed(self.spark, path, ddl, table.key, buckets) for path in paths
        )
        return union_bucketed(scans, table.key)

    def changes(self, table: Table) -> DataFrame:
        """Return rows added since the last full write, keeping the latest per key for upserts."""
        paths = self.paths(table.name)[1:]
        if not table.upserted:
            return self._scan(table, paths, table.ddl)
        ddl = f"{table.ddl}, {RETRACTED} boolean"
        layer_dfs = [
            self._scan(table, [path], ddl).fillna({RETRACTED: False}) for path in paths
        ]
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        indexed_dfs = (
            df.withColumn("layer", F.lit(i)) for i, df in enumerate(layer_dfs)
        )
        value_columns = [column for column in table.columns if column not in table.key]
        return (
            union_bucketed(indexed_dfs, table.key)
            .groupBy(*table.key)
            .agg(F.max_by(F.struct(*value_columns, RETRACTED), "layer").alias("latest"))
            .select(*table.key, "latest.*")
        )

    @property
    def pull_requests(self) -> DataFrame:
        return self.read(PULL_REQUESTS)

    @property
    def commits(self) -> DataFrame:
        return self.read(COMMITS)

    @property
    def reviews(self) -> DataFrame:
        return self.read(REVIEWS)

    @property
    def weekly_code_stats(self) -> DataFrame:
        return self.read(WEEKLY_CODE_STATS)


class Store:
    """A directory of versioned tables that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystemClient(spark)
        self.root = self._files.absolute(root)

    def _manifest(self, version: int) -> str:
        return f"{self.root}/{_VERSIONS}/{version:010d}.json"

    def exists(self) -> bool:
        return self._files.exists(self._manifest(0))

    def create(
        self, tables: Iterable[Table] = STORE_TABLES, seed: Snapshot | None = None
    ) -> "Store":
        """Create the store with `tables` if it does not exist.

        Tables present in `seed` reference its files in place, without copying them. All other
        tables start empty. The seed defaults to any Parquet export in the store's root directory.
        """
        if not self.exists():
            seed = seed or _open_export(self.spark, self.root)
            layers = {
                t.name: seed.paths(t.name) if t.name in seed.layers else []
                for t in tables
            }
            self.publish(Snapshot(self.spark, self.root, layers, seed.facts))
        return self

    def latest_version(self) -> int:
        """Return the latest version number.

        Versions are contiguous, so an exponential search avoids listing every manifest.
        """
        if not self.exists():
            raise MissingStoreError(f"There is no store at {self.root}")
        latest, step = 0, 1
        while step:
            if self._files.exists(self._manifest(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        manifest = json.loads(self._files.read_text(self._manifest(version)))
        return Snapshot(
            self.spark, self.root, manifest["tables"], manifest["facts"], version
        )

    def update(self) -> "Update":
        return Update(self, self.snapshot())

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List layer directories not referenced by the last `keep_versions` snapshots.

        These come from old or failed updates, and the store never deletes them. They are safe to
        remove once no reader is using an older snapshot.
        """
        if keep_versions < 1:
            raise ValueError("The latest version is always kept")
        latest = self.latest_version()
        retained = [
            self.snapshot(v)
            for v in range(max(0, latest + 1 - keep_versions), latest + 1)
        ]
        referenced_paths = {
            path for s in retained for name in s.layers for path in s.paths(name)
        }
        layer_paths = (
            f"{self.root}/{table}/{layer}"
            for table in self._files.names(self.root)
            for layer in self._files.names(f"{self.root}/{table}", "[0-9]" * 10 + "-*")
            if int(layer.split("-")[0]) <= latest
        )
        return [path for path in layer_paths if path not in referenced_paths]

    def publish(self, snapshot: Snapshot) -> None:
        manifest = json.dumps({"tables": snapshot.layers, "facts": snapshot.facts})
        try:
            self._files.create_text(self._manifest(snapshot.version), manifest)
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{self.root} has a version {snapshot.version}"
            ) from error


class Update:
    """A store transaction whose staged changes become visible to readers on `commit`."""

    def __init__(self, store: Store, before: Snapshot):
        self.before = before
        self._store = store
        self._files = FileSystemClient(before.spark)
        self._layers = dict(before.layers)
        self._facts = dict(before.facts)

    def state(self) -> Snapshot:
        """Return a snapshot that includes the staged changes."""
        layers = dict(self._layers)
        metadata = dict(self._facts)
        return replace(
            self.before, layers=layers, facts=metadata, version=self.before.version + 1
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table, including staged changes."""
        return self.state().read(table)

    def layers(self, table: Table) -> list[str]:
        """Return the table's layer names, including staged layers, oldest first."""
        return self._layers.get(table.name, [])

    def joinable(self, table: Table) -> DataFrame:
        """Read the table for a join on its key, using bucketing to avoid a shuffle if worthwhile.

        A large or restated table with missing or too few buckets is rewritten once, so that only
        the other side is shuffled. Unbucketed tables are still shuffled. Broadcast is always
        disabled because small files can contain many rows.
        """
        if self._is_worth_bucketing(table) and self._lacks_buckets(table):
            self.compact(table)
        return disable_broadcast(self.read(table))

    def compact(self, table: Table) -> None:
        """Compact the table into a single layer, bucketed if keyed. No-op if already compacted."""
        if len(self.layers(table)) > 1 or self._lacks_buckets(table):
            self._write_rows(table, self.read(table), (), self._buckets_needed(table))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        is_large = self._size(table) > LARGE_TABLE_BYTES
        return self._write_rows(
            table, df, (), self._buckets_needed(table) if is_large else None
        )

    def add(self, table: Table, df: DataFrame) -> DataFrame:
        """Append or upsert `df` and return the written rows. Upserts require one row per key.

        Columns outside the table schema are dropped, except for the tombstone column. Empty input
        does not add a delta layer.
        """
        existing_layers = self.layers(table)
        if not existing_layers and RETRACTED in df.columns:
            df = df.filter(~F.col(RETRACTED))
        buckets = self.state().buckets(table) if existing_layers else None
        written_df = self._write_rows(table, df, existing_layers, buckets)
        if existing_layers and written_df.isEmpty():
            self._files.remove(self.state().paths(table.name)[-1])
            self._layers[table.name] = existing_layers
            return written_df.limit(0)
        if len(existing_layers) >= MAX_LAYERS:
            self.merge_layers(table)
        return written_df

    def merge_layers(self, table: Table) -> None:
        """Compact to at most two layers, rewriting the base only if deltas are relatively large."""
        snapshot = self.state()
        sizes = [self._files.size(path) for path in snapshot.paths(table.name)]
        if sum(sizes[1:]) > MAX_CHANGED_SHARE * sum(sizes[:1]):
            should_bucket = snapshot.buckets(table) or sum(sizes) > LARGE_TABLE_BYTES
            buckets = self._buckets_needed(table) if should_bucket else None
            self._write_rows(table, snapshot.read(table), (), buckets)
        elif len(sizes) > 2:
            base_layers = self.layers(table)[:1]
            self._write_rows(
                table, snapshot.changes(table), base_layers, snapshot.buckets(table)
            )

    def write(
        self,
        name: str,
        writer: Callable[[str], Any],
        keep_layers: Iterable[str] = (),
        suffix: str = "",
    ) -> str:
        """Write a layer with `writer`, stage it after `keep_layers` for `name`, return its path."""
        layer = f"{name}/{self.before.version + 1:010d}-{uuid.uuid4().hex[:12]}{suffix}"
        path = f"{self.before.root}/{layer}"
        writer(path)
        self._layers[name] = [*keep_layers, layer]
        return path

    def _write_rows(
        self,
        table: Table,
        df: DataFrame,
        keep_layers: Iterable[str],
        buckets: int | None,
    ) -> DataFrame:
        typed_df = df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in table.types.items()
            ),
            *(column for column in df.columns if column == RETRACTED),
        )
        if buckets:
            writer = partial(write_bucketed, typed_df, key=table.key, buckets=buckets)
            path = self.write(table.name, writer, keep_layers, f"-buckets{buckets}")
        else:
            path = self.write(table.name, typed_df.write.parquet, keep_layers)
        return self.before.spark.read.schema(typed_df.schema).parquet(path)

    def _size(self, table: Table) -> int:
        paths = self.state().paths(table.name) if self.layers(table) else ()
        return sum(map(self._files.size, paths))

    def _buckets_needed(self, table: Table) -> int | None:
        """Return the target bucket count, scaled in powers of two so that it rarely changes.

        With fewer buckets than shuffle partitions, Spark would shuffle the table to match a batch.
        Restated tables start doubling from exactly the shuffle partition count, so a batch grouped
        by the key is already co-partitioned with the buckets.
        """
        shuffle_partitions = int(
            self.before.spark.conf.get("spark.sql.shuffle.partitions")
        )
        required = max(shuffle_partitions, self._size(table) / MAX_BUCKET_BYTES)
        max_buckets = int(
            self.before.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        base = shuffle_partitions if table.restated else 1
        return (
            min(base * 2 ** math.ceil(math.log2(required / base)), max_buckets)
            if table.key
            else None
        )

    def _is_worth_bucketing(self, table: Table) -> bool:
        size = self._size(table)
        exceeds_min_size = (
            table.restated and size > MIN_BUCKET_BYTES * self._buckets_needed(table)
        )
        return exceeds_min_size or size > LARGE_TABLE_BYTES

    def _lacks_buckets(self, table: Table) -> bool:
        if not (table.key and self.layers(table)):
            return False
        return (self.state().buckets(table) or 0) < self._buckets_needed(table)

    def record(self, **facts: Any) -> None:
        """Stage small JSON metadata, such as progress, to commit atomically with the tables."""
        self._facts.update(facts)

    def commit(self) -> Snapshot:
        after = self.state()
        self._store.publish(after)
        old_layers = self.before.layers
        changed = [
            name
            for name, layers in after.layers.items()
            if layers != old_layers.get(name)
        ]
        logger.info(
            "Committed version %d of %s, changing %s",
            after.version,
            after.root,
            changed,
        )
        return after


def _merge_changes_single_pass(
    base_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge changes into a bucketed base layer in a single pass.

    An anti-join would scan a large `changes_df` twice. As in a join, a key containing a null
    matches no row in `base_df`.
    """
    aligned_df = base_df.withColumn(RETRACTED, F.lit(None).cast("boolean"))
    has_null_key = F.greatest(F.lit(False), *map(F.isnull, key))
    is_unchanged = has_null_key | (
        F.count(RETRACTED).over(Window.partitionBy(*key)) == 0
    )
    return (
        union_bucketed([aligned_df, changes_df], key)
        .withColumn("is_current", F.coalesce(~F.col(RETRACTED), is_unchanged))
        .filter("is_current")
        .select(*base_df.columns)
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    columns = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.types.items()
    )
    return spark.range(1).selectExpr(*columns).limit(0)


def _open_export(spark: SparkSession, root: str) -> Snapshot:
    names = FileSystemClient(spark).names(root, "*.parquet")
    return Snapshot(
        spark, root, {name.removesuffix(".parquet"): [name] for name in names}
    )


def open_tables(spark: SparkSession, path: str) -> Snapshot:
    """Open the latest snapshot of a store, or a plain export of `<table>.parquet` files."""
    store = Store(spark, path)
    if store.exists():
        return store.snapshot()
    export = _open_export(spark, store.root)
    if not export.layers:
        raise MissingStoreError(f"There is no store at {path}")
    return export


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table from a store or export using its declared schema."""
    return open_tables(spark, path).read(table)


def write_table(df: DataFrame, path: str, table: Table) -> Snapshot:
    """Overwrite a table in the store at `path`. A new store is created with four empty tables."""
    update = Store(df.sparkSession, path).create().update()
    update.replace(table, df.select(*table.columns))
    return update.commit()
