"""Streaming table readers for incoming files and backfill replays."""

import math

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from repotide.schemas import Table
from repotide.sources.files import FileSystemClient
from repotide.sources.scratch import Workspace
from repotide.sources.store import Snapshot

_CORRUPT_RECORD_COLUMN = "damaged_line"


def load_table(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    table: Table,
    file_format: str,
) -> DataFrame:
    """Load the table's declared columns and each row's source `file`, without partition discovery.

    Malformed JSON lines, such as those left by a crashed fetcher, do not fail the job. Each becomes
    a response with a null status, the raw line as its body, and any fields that precede the body.
    """
    reader = reader.format(file_format).option("recursiveFileLookup", "true")
    source_file = F.col("_metadata.file_path").alias("file")
    if file_format != "json":
        return reader.schema(table.ddl).load(path).select("*", source_file)
    reader = reader.schema(f"{table.ddl}, {_CORRUPT_RECORD_COLUMN} string")
    raw_df = reader.load(
        path, mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    json_prefix = F.regexp_replace(corrupt_record, r'(?s),\s*"body"\s*:.*', "}")
    recovered = {
        name: F.get_json_object(json_prefix, f"$.{name}") for name in table.columns
    }
    recovered |= {"status": F.lit(None), "body": corrupt_record}
    columns = (
        F.when(corrupt_record.isNull(), F.col(name))
        .otherwise(recovered[name].try_cast(dtype))
        .alias(name)
        for name, dtype in table.types.items()
    )
    return raw_df.select(*columns, source_file)


def file_stream(
    spark: SparkSession,
    path: str,
    table: Table,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the directory or single file at `path` with the table's declared schema."""
    # By default, Spark ignores new files with a timestamp over a week older than the latest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not FileSystemClient(spark).is_folder(path):
        # The file stream source only accepts a single file as a glob pattern.
        parent_dir, file_name = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    return load_table(reader, path, table, file_format).drop("file")


def replay_stream(
    snapshot: Snapshot, table: Table, num_batches: int, workspace: Workspace
) -> DataFrame:
    """Replay a stored table as about `num_batches` micro-batches, with no ordering guarantee.

    A single-layer table with enough files is streamed in place. Otherwise, it is first copied to
    `workspace` and split into sufficiently small files, without a shuffle.
    """
    spark = snapshot.spark
    df = snapshot.read(table)
    paths = snapshot.paths(table.name)
    if len(paths) == 1 and len(df.inputFiles()) >= num_batches:
        path = paths[0]
    else:
        path = workspace.new_path()
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
    num_files = len(spark.read.schema(table.ddl).parquet(path).inputFiles())
    return file_stream(
        spark, path, table, files_per_batch=math.ceil(num_files / num_batches)
    )
