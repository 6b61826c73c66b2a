"""Convert between flat report rows and paginated JSON.

A shape is an aggregate expression that collects rows into the struct or array to serialize.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.arithmetic import ceil_div
from repotide.operators.combine import union_by_name

# Maximum number of entries per list on a page.
PAGE_ROWS = 100_000


def ordered_list(*fields: Column | str, where: Column | None = None) -> Column:
    """Collect rows with a non-null `position` into an array sorted by it; empty if none match."""
    condition = (
        F.isnotnull("position") if where is None else F.isnotnull("position") & where
    )
    entry = F.struct("position", F.struct(*fields).alias("item"))
    return F.sort_array(F.collect_list(F.when(condition, entry)))["item"]


def pages(
    rows: DataFrame, shape: Column, reports: DataFrame | None = None
) -> DataFrame:
    """Return one row per 1-based `page`, with its row count in `rows` and its document in `json`.

    `shape` defines the document structure. `reports` holds one row of key columns per report and
    defaults to a single report. Every report gets a first page, even if it has no rows.
    """
    reports = (
        rows.sparkSession.range(0, 1, 1, 1).select() if reports is None else reports
    )
    page = (
        F.coalesce(ceil_div("position", PAGE_ROWS), F.lit(1)).cast("int").alias("page")
    )
    json_text = F.to_json(shape, {"ignoreNullFields": "false"})
    return (
        union_by_name(rows, reports)
        .groupBy(*reports.columns, page)
        .agg(F.count("position").alias("rows"), json_text.alias("json"))
    )


def positioned(entries: Column) -> Column:
    """Add the report-wide `position` to each entry of an array parsed from a `page`."""
    page_offset = (F.col("page") - 1) * PAGE_ROWS
    return F.transform(
        entries,
        lambda entry, index: entry.withField("position", page_offset + index + 1),
    )
