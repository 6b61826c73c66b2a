"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a result there truncates its lineage, survives executor loss, and gives the optimizer
accurate size statistics for downstream joins.
"""

import functools
import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from repotide.sources.buckets import read_bucketed, write_bucketed
from repotide.sources.files import FileSystemClient

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_root()


@functools.cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="repotide-")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def write_and_read(
    df: DataFrame, path: str, key: Sequence[str] = (), buckets: int | None = None
) -> DataFrame:
    """Write `df` to a new Parquet table and read it back. Bucket by `key` if `buckets` is set."""
    if buckets:
        write_bucketed(df, path, key, buckets)
        ddl = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        return read_bucketed(df.sparkSession, path, ddl, key, buckets)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to scratch storage and read it back, so that reuse does not recompute it."""
    return write_and_read(df, new_scratch_path(df.sparkSession, label))


class Workspace:
    """A scratch folder for one computation's intermediate results, deleted on context exit.

    Use `materialize` instead of `save` for results that must outlive the `with` block.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._files = FileSystemClient(spark)
        self._folder = new_scratch_path(spark, label)
        self._steps: dict[DataFrame, str] = {}
        self._cached: list[DataFrame] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in self._cached:
            df.unpersist()
        self._files.remove(self._folder)

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def save(
        self,
        df: DataFrame,
        replacing: DataFrame | None = None,
        key: Sequence[str] = (),
        buckets: int | None = None,
    ) -> DataFrame:
        """Materialize an intermediate result, then delete the files of `replacing`, if given.

        A result saved with a table's `key` and `buckets` can be added to it without a shuffle.
        """
        path = self.new_path()
        saved_df = write_and_read(df, path, key, buckets)
        self._steps[saved_df] = path
        self.discard(replacing)
        return saved_df

    def without_buckets(self, saved_df: DataFrame) -> DataFrame:
        """Read a saved result as plain Parquet, for operations that do not use its bucket key."""
        return saved_df.sparkSession.read.schema(saved_df.schema).parquet(
            self._steps[saved_df]
        )

    def discard(self, saved_df: DataFrame | None) -> None:
        """Delete the files of `saved_df`. Do nothing if this workspace did not write it."""
        if saved_df in self._steps:
            self._files.remove(self._steps.pop(saved_df))

    def save_measured(
        self, df: DataFrame, aggregate: Column, replacing: DataFrame | None = None
    ) -> tuple[DataFrame, Any]:
        """Materialize `df` and compute `aggregate` in the same pass, returning both results."""
        observation = Observation()
        saved_df = self.save(
            df.observe(observation, aggregate.alias("value")), replacing
        )
        return saved_df, observation.get["value"]

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist `df` until the `with` block exits. Lost partitions are recomputed."""
        self._cached.append(df.persist())
        return df
