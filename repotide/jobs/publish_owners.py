"""Publish the seven reports for every owner in a single job.

Seven files for each of millions of owners would overwhelm a file system, so pages are written as
JSON Lines: `{"owner": ..., "report": ..., "page": ..., "rows": ..., "document": ...}`. The output
is hash-partitioned by owner into folders `shelf=<crc32(owner) % the version's partition count>`.
"""

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.operators import owner_reports, rendering, report_shapes
from repotide.operators.combine import union_by_name
from repotide.operators.reports import SUMMARY_FIGURES, cell_position
from repotide.schemas import STORE_TABLES
from repotide.sources.files import FileSystemClient
from repotide.sources.scratch import Workspace
from repotide.sources.store import Snapshot, Store

OWNERS_PER_SHELF = 1000

_PAGES_TABLE = "owner-reports"
_HEADER_SCHEMA = "owner string, report string, page int, rows bigint"
_DOCUMENT_KEY = ',"document":'


@dataclass(frozen=True)
class _OwnerReport:
    """A report's JSON layout and a function mapping each of its rows to an array of metrics."""

    shape: report_shapes.ReportShape
    figures: Callable[[Column], Column]

    def unfold(self, document: Column) -> Column:
        """Flatten a parsed document into an array of metrics."""
        return F.flatten(F.transform(self.shape.unfold(document), self.figures))


def _build_metrics(
    section: Column, position: Column, label: Column, value: Column
) -> Column:
    dimensions = (
        section.alias("section"),
        position.alias("position"),
        label.alias("label"),
    )
    return F.array(F.struct(*dimensions, value.cast("double").alias("value")))


def _counts(row: Column) -> Column:
    return _build_metrics(row.section, row.position, row.label, row["count"])


def _heatmap_metrics(row: Column) -> Column:
    return _build_metrics(
        F.lit("cells"), cell_position(row.dow, row.hour), F.lit(""), row["count"]
    )


def _metrics_per_field(
    row: Column, position: Column, label: Column, *fields: str
) -> Column:
    return F.concat(
        *(_build_metrics(F.lit(name), position, label, row[name]) for name in fields)
    )


_REPORTS = {
    "summary": _OwnerReport(
        report_shapes.SUMMARY,
        lambda row: _metrics_per_field(row, F.lit(1), F.lit(""), *SUMMARY_FIGURES),
    ),
    "timeseries": _OwnerReport(report_shapes.TIMESERIES, _counts),
    "heatmap": _OwnerReport(report_shapes.HEATMAP, _heatmap_metrics),
    "pr_distribution": _OwnerReport(
        report_shapes.PR_DISTRIBUTION,
        lambda row: _build_metrics(
            F.lit("buckets"), row.position, row.bucket, row["count"]
        ),
    ),
    "review_turnaround": _OwnerReport(
        report_shapes.REVIEW_TURNAROUND,
        lambda row: _build_metrics(row.scope, row.position, row.repo, row.avg_hours),
    ),
    "code_churn": _OwnerReport(
        report_shapes.CODE_CHURN,
        lambda row: _metrics_per_field(
            row, row.position, row.week, "additions", "deletions"
        ),
    ),
    "contributors": _OwnerReport(report_shapes.CONTRIBUTORS, _counts),
}


def publish_owner_reports(state: Snapshot, site: str, tz: str = "UTC") -> Snapshot:
    """Publish the per-owner reports for one store snapshot as a new version of `site`.

    To publish a single owner or repo, pass `state.within(scope)`.
    """
    site_update = Store(state.spark, site).create(tables=()).update()
    with Workspace(state.spark, "owners") as workspace:
        prs, commits, reviews, stats = (state.read(table) for table in STORE_TABLES)
        # Sort by section so that a report reading one section can skip the others.
        name_counts = workspace.save(
            owner_reports.name_counts(commits, prs, reviews).sortWithinPartitions(
                "section"
            )
        )
        summary, num_owners = workspace.save_measured(
            owner_reports.summary(
                prs, name_counts, owner_reports.distinct_owners(stats)
            ),
            F.count("*"),
        )
        num_partitions = max(1, math.ceil(num_owners / OWNERS_PER_SHELF))
        header = F.to_json(F.struct("owner", "report", "page", "rows"))
        lines = _render_pages(
            prs, commits, reviews, stats, name_counts, summary, tz
        ).select(
            (F.crc32(F.col("owner").cast("binary")) % num_partitions).alias("shelf"),
            F.concat(
                F.left(header, F.length(header) - 1),
                F.lit(_DOCUMENT_KEY),
                "json",
                F.lit("}"),
            ),
        )
        site_update.write(
            _PAGES_TABLE,
            lines.hint("rebalance", "shelf").write.partitionBy("shelf").text,
        )
    metadata = {
        "store": state.root,
        "store_version": state.version,
        "tz": tz,
        **vars(state.scope),
    }
    site_update.record(owner_reports={"shelves": num_partitions, **metadata})
    return site_update.commit()


def _render_pages(
    prs: DataFrame,
    commits: DataFrame,
    reviews: DataFrame,
    stats: DataFrame,
    name_counts: DataFrame,
    summary: DataFrame,
    tz: str,
) -> DataFrame:
    owners = summary.select("owner")
    report_dfs = {
        "summary": summary,
        "timeseries": owner_reports.timeseries(commits, name_counts),
        "heatmap": owner_reports.heatmap(commits, tz),
        "pr_distribution": owner_reports.pr_distribution(prs),
        "review_turnaround": owner_reports.review_turnaround(prs, reviews),
        "code_churn": owner_reports.code_churn(stats),
        "contributors": owner_reports.contributors(name_counts),
    }
    return union_by_name(
        *(
            rendering.pages(report_dfs[name], report.shape.fold(), owners).withColumn(
                "report", F.lit(name)
            )
            for name, report in _REPORTS.items()
        )
    )


def read_owner_pages(site_snapshot: Snapshot, owner: str | None = None) -> DataFrame:
    """Read the JSON report pages of all owners, or of one `owner` by scanning only its partition."""
    (folder,) = site_snapshot.paths(_PAGES_TABLE)
    if owner is not None:
        folder += f"/shelf={zlib.crc32(owner.encode()) % site_snapshot.facts['owner_reports']['shelves']}"
    paths = [folder] if FileSystemClient(site_snapshot.spark).exists(folder) else []
    header, document = (F.split("value", _DOCUMENT_KEY, 2)[i] for i in (0, 1))
    pages = site_snapshot.spark.read.text(paths, recursiveFileLookup=True).select(
        F.inline(F.array(F.from_json(F.concat(header, F.lit("}")), _HEADER_SCHEMA))),
        F.left(document, F.length(document) - 1).alias("json"),
    )
    return pages if owner is None else pages.filter(F.col("owner") == owner)


def extract_owner_metrics(pages: DataFrame) -> DataFrame:
    """Flatten the output of `read_owner_pages` to one row per metric in a single pass.

    Each page is parsed as `{"<report>": <document>}`, so one schema covers all reports.
    """
    report_col = F.col("report")

    def extract_metrics(document: Column) -> Column:
        cases = (
            F.when(report_col == name, report.unfold(document[name]))
            for name, report in _REPORTS.items()
        )
        return F.coalesce(*cases)

    fields = ", ".join(
        f"{name}: {report.shape.schema}" for name, report in _REPORTS.items()
    )
    combined_shape = report_shapes.ReportShape(
        f"struct<{fields}>", unfold=extract_metrics
    )
    wrapped_json = F.concat(F.lit('{"'), report_col, F.lit('":'), "json", F.lit("}"))
    return combined_shape.rows(
        pages.withColumn("json", wrapped_json), "owner", "report"
    )
