"""Spark session configuration. These settings affect performance only, not results."""

import warnings

from pyspark.sql import SparkSession

_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Above this partition count Spark reports only average shuffle block sizes, which hides skew from
# adaptive query execution (AQE), unless it is configured to report skewed blocks accurately.
_MAX_ACCURATE_SIZE_PARTITIONS = 2000
_SKEWED_BLOCK_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"

# Static configs that can be set only at session startup.
STARTUP_CONF = {
    "spark.app.name": "repotide",
    "spark.ui.enabled": "false",
    _SKEWED_BLOCK_FACTOR_KEY: "5",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied only when the cluster has not already set them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    _FORCE_SKEW_JOIN_KEY: "true",
    # Unlike INT96, this encoding has min/max statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # These streaming queries never evict state, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project's configs. `overrides` take highest precedence."""
    spark = SparkSession.builder.config(
        map=STARTUP_CONF | (overrides or {})
    ).getOrCreate()
    for key in DEFAULT_CONF:
        _apply_default(spark, key)
    return spark


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Let AQE split skewed join partitions even when an aggregation on the join key follows.

    By default Spark keeps such a key in one task to avoid an extra shuffle. An existing session
    setting is not overridden.
    """
    _apply_default(spark, _FORCE_SKEW_JOIN_KEY)
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    reports_skewed_blocks = float(spark.conf.get(_SKEWED_BLOCK_FACTOR_KEY, "-1")) > 0
    if num_partitions > _MAX_ACCURATE_SIZE_PARTITIONS and not reports_skewed_blocks:
        warnings.warn(
            f"Start Spark with {_SKEWED_BLOCK_FACTOR_KEY}=5, or hot join keys may go unnoticed",
            stacklevel=2,
        )


def _apply_default(spark: SparkSession, key: str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, DEFAULT_CONF[key])
