"""Reports as JSON files: `page-00001.json` and so on, each a whole document, and an `index.json`.

The index is written last. It lists the pages with their numbers of rows, and gives the total.
"""

import json
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from repotide.sources.files import FileSystemClient

INDEX_FILE = "index.json"


def write_report(pages_df: DataFrame, path: str) -> None:
    """Write rendered pages to the new folder `path`, with one subfolder per `name` if present."""
    fs = FileSystemClient(pages_df.sparkSession)
    observation = Observation()
    if fs.exists(path) and fs.names(path):
        raise FileExistsError(path)
    partition_columns = [
        column for column in ("name", "page") if column in pages_df.columns
    ]
    observed_df = pages_df.observe(
        observation, F.collect_list(F.struct(*partition_columns, "rows")).alias("pages")
    )
    staging_path = f"{path}/_draft-{uuid.uuid4().hex}"
    observed_df.select(*partition_columns, "json").write.partitionBy(
        *partition_columns
    ).text(staging_path, compression="none")

    indexes = defaultdict(list)
    for *partition_values, row_count in sorted(observation.get["pages"]):
        partition_path = "/".join(
            [
                staging_path,
                *(
                    f"{key}={value}"
                    for key, value in zip(partition_columns, partition_values)
                ),
            ]
        )
        folder = "/".join([path, *partition_values[:-1]])
        file_name = f"page-{partition_values[-1]:05d}.json"
        fs.make_folder(folder)
        fs.rename(
            f"{partition_path}/{fs.names(partition_path)[0]}", f"{folder}/{file_name}"
        )
        indexes[folder].append({"file": file_name, "rows": row_count})
    fs.remove(staging_path)
    for folder, entries in indexes.items():
        index = {"rows": sum(entry["rows"] for entry in entries), "pages": entries}
        fs.create_text(f"{folder}/{INDEX_FILE}", json.dumps(index))


def read_pages(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the report pages in `folders` as rows of `folder`, `page` and `json`."""
    regex_args = F.col("_metadata.file_path"), r"^(.*)/page-(\d+)\.json$"
    return spark.read.text(list(folders), pathGlobFilter="page-*.json").select(
        F.regexp_extract(*regex_args, 1).alias("folder"),
        F.regexp_extract(*regex_args, 2).cast("int").alias("page"),
        F.col("value").alias("json"),
    )
