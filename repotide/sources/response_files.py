"""Ingest responses that a fetcher saved as individual files, with request parameters in the path:

    <folder>/review_pages/run=<epoch seconds>/org=<org>/repo=<name>/pr_number=<n>/17-1-200.json

The file name holds the response ID, page number (or attempt) and HTTP status. Only reviews have the
`pr_number=` partition. Many small files are slow to list and open, so they are read once and
compacted into the landing folder.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.schemas import PAGE_TABLES, Table
from repotide.sources.files import FileSystemClient
from repotide.sources.landing import Landing, Run

_FILE_NAME_PATTERN = r"/(\d+)-(\d+)-(\d+)\.json$"


def _run_folder(folder: str, table: Table, run: Run) -> str:
    return f"{folder}/{table.name}/run={run.id}"


def _run_relative_path(path_column: str) -> Column:
    return F.substring_index(path_column, "/run=", -1).alias("place")


def _partition_value(name: str) -> Column:
    """Extract a partition value, decoding twice: it is escaped on disk and again in the URI."""
    value = F.regexp_extract("place", f"/{name}=([^/]*)/", 1)
    for _ in range(2):
        value = F.coalesce(
            F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B"))), value
        )
    return value


def read_response_files(
    spark: SparkSession, folder: str, table: Table, run: Run
) -> DataFrame:
    """Read one run's response files into the schema of `table`. An invalid file name is an error.

    Spark scans skip zero-byte files, so the file listing is left-joined to the contents to keep
    them. Such a response gets an empty body, and its `saved_at` defaults to the run timestamp.
    """
    raw_df = spark.read.text(
        _run_folder(folder, table, run), wholetext=True, recursiveFileLookup=True
    )
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(raw_df.inputFiles(), pa.string())})
    )
    contents_df = raw_df.select(
        _run_relative_path("_metadata.file_path"),
        "_metadata.file_modification_time",
        "value",
    )
    files_df = paths_df.select("path", _run_relative_path("path")).join(
        contents_df, "place", "left"
    )

    path = F.col("path")
    file_name_error = F.raise_error(F.concat(F.lit("Not a response file: "), path))
    response_id, page_or_attempt, status = (
        F.when(
            path.rlike(_FILE_NAME_PATTERN),
            F.regexp_extract(path, _FILE_NAME_PATTERN, group),
        ).otherwise(file_name_error)
        for group in (1, 2, 3)
    )
    saved_at = F.coalesce(F.unix_seconds("file_modification_time"), F.lit(run.id))
    responses_df = files_df.withColumns(
        {
            "response_id": response_id,
            "run_at": F.lit(run.at),
            "org": _partition_value("org"),
            "repo_name": _partition_value("repo"),
            "pr_number": _partition_value("pr_number"),
            "attempt" if "attempt" in table.columns else "page_no": page_or_attempt,
            "status": status,
            "saved_at": F.timestamp_seconds(saved_at),
            "body": F.coalesce("value", F.lit("")),
        }
    )
    return responses_df.select(
        *(F.col(column).cast(dtype) for column, dtype in table.types.items())
    )


def land_run(folder: str, landing: Landing, run: Run) -> None:
    """Compact a run's files into `landing` and mark it finished. Reruns add only missing rows."""
    fs = FileSystemClient(landing.spark)
    tables = [
        table for table in PAGE_TABLES if fs.exists(_run_folder(folder, table, run))
    ]
    if not tables:
        raise FileNotFoundError(f"{folder} has no responses of run {run.id}")
    for table in tables:
        responses_df = read_response_files(landing.spark, folder, table, run)
        if fs.exists(landing.folder):
            responses_df = responses_df.join(
                landing.read(table, [run]), "response_id", "left_anti"
            )
        landing.save(table, responses_df)
    if not landing.is_finished(run):
        landing.mark_finished(run)
