"""Helpers for reading a corpus, sampling training examples and limiting intermediate storage."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from repotide.sources.scratch import Workspace

_STEP_SETTINGS = {
    # Materialized steps are never recomputed, so their shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id` and `label` for up to `max_rows` labelled documents, sampled by ID hash.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels.
    """
    return (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select("doc_id", "label")
    )


def collect_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> list[Row]:
    """Collect the top `limit` rows, merging in one task so only those rows reach the driver."""
    return df.orderBy(*order_by).limit(limit).coalesce(1).collect()


@contextmanager
def written_steps(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a workspace with skew join optimization and shuffle file cleanup enabled.

    The original session configuration is restored on exit.
    """
    original_conf = {key: spark.conf.get(key, None) for key in _STEP_SETTINGS}
    for key, value in _STEP_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        with Workspace(spark, label) as workspace:
            yield workspace
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
