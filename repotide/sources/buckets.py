"""Bucketed Parquet datasets, which Spark joins and groups on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog. Each dataset is registered just long enough to
write it or resolve a scan, so the session's in-memory catalog is sufficient and no tables remain.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_bucketed(
    rows: DataFrame, path: str, key: Sequence[str], buckets: int
) -> None:
    """Write one file per bucket, sorted by `key`, to the new folder `path`."""
    writer = rows.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy(*key)
    with _temp_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, ddl: str, key: Sequence[str], buckets: int
) -> DataFrame:
    """Read a dataset written by `write_bucketed`. `key` and `buckets` must match the write."""
    key_columns = ", ".join(key)
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({ddl}) USING parquet CLUSTERED BY ({key_columns})"
            f" SORTED BY ({key_columns}) INTO {buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


def union_bucketed(dfs: Iterable[DataFrame], key: Sequence[str]) -> DataFrame:
    """Union DataFrames by name, preserving bucketing if they share the same bucket spec.

    Spark 4.1 loses a union's bucketing once a pushed-down filter makes a key non-nullable. Aliasing
    the key avoids this, and unique metadata stops the optimizer from removing the alias.
    """
    aliases = {
        name: F.col(name).alias(name, metadata={"union": uuid.uuid4().hex})
        for name in key
    }
    aliased_dfs = (
        df.select(*(aliases.get(name, name) for name in df.columns)) for df in dfs
    )
    return reduce(DataFrame.unionByName, aliased_dfs)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"repotide_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
