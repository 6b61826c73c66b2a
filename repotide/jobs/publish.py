"""Publish the seven reports and the dashboard panels as JSON."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.concurrency import run_steps
from repotide.operators import (
    churn,
    heatmaps,
    lead_time,
    rendering,
    report_shapes,
    reports,
)
from repotide.sources.documents import read_pages, write_report
from repotide.sources.store import Snapshot, Store

PANELS = ("cards", "weeks", "reviewers", "heatmap", "lead_times")


@dataclass(frozen=True)
class Report:
    """A report definition: its query, given a snapshot and time zone, and its JSON layout."""

    name: str
    compute: Callable[[Snapshot, str], DataFrame]
    shape: report_shapes.ReportShape

    def write(self, snapshot: Snapshot, path: str, tz: str = "UTC") -> DataFrame:
        """Write the report to the new folder `path` and return the written rows."""
        write_report(
            rendering.pages(self.compute(snapshot, tz), self.shape.fold()), path
        )
        return self.shape.rows(read_pages(snapshot.spark, path))


SUMMARY = Report(
    "summary",
    lambda snapshot, tz: reports.summary(snapshot.pull_requests, snapshot.commits),
    report_shapes.SUMMARY,
)
TIMESERIES = Report(
    "timeseries",
    lambda snapshot, tz: reports.timeseries(snapshot.commits, snapshot.reviews),
    report_shapes.TIMESERIES,
)
HEATMAP = Report(
    "heatmap",
    lambda snapshot, tz: reports.with_cell_position(
        heatmaps.commit_heatmap(snapshot.commits, tz)
    ),
    report_shapes.HEATMAP,
)
PR_DISTRIBUTION = Report(
    "pr-distribution",
    lambda snapshot, tz: lead_time.lead_time_distribution(snapshot.pull_requests),
    report_shapes.PR_DISTRIBUTION,
)
REVIEW_TURNAROUND = Report(
    "review-turnaround",
    lambda snapshot, tz: reports.review_turnaround(
        snapshot.pull_requests, snapshot.reviews
    ),
    report_shapes.REVIEW_TURNAROUND,
)
CODE_CHURN = Report(
    "code-churn",
    lambda snapshot, tz: churn.code_churn(snapshot.weekly_code_stats),
    report_shapes.CODE_CHURN,
)
CONTRIBUTORS = Report(
    "contributors",
    lambda snapshot, tz: reports.contributors(
        snapshot.commits, snapshot.pull_requests, snapshot.reviews
    ),
    report_shapes.CONTRIBUTORS,
)
REPORTS = (
    SUMMARY,
    TIMESERIES,
    HEATMAP,
    PR_DISTRIBUTION,
    REVIEW_TURNAROUND,
    CODE_CHURN,
    CONTRIBUTORS,
)


def publish_reports(snapshot: Snapshot, site: str, tz: str = "UTC") -> Snapshot:
    """Publish all reports for one store snapshot as a new version of `site`.

    The site is versioned like a store: its latest manifest lists each report's folder, and is
    committed only after all reports are written, so readers never see a mix of two versions. To
    publish a single owner or repo, pass `snapshot.within(scope)`.
    """
    site_update = Store(snapshot.spark, site).create(tables=()).update()
    writers = {
        report.name: partial(report.write, snapshot, tz=tz) for report in REPORTS
    }
    run_steps(
        snapshot.spark, [partial(site_update.write, *item) for item in writers.items()]
    )
    site_update.record(
        store=snapshot.root,
        store_version=snapshot.version,
        tz=tz,
        **vars(snapshot.scope),
    )
    return site_update.commit()


def read_published_pages(site_snapshot: Snapshot) -> DataFrame:
    """Read the raw JSON of every report page in a published site version."""
    folders = [
        folder for report in REPORTS for folder in site_snapshot.paths(report.name)
    ]
    report = F.regexp_extract("folder", "([^/]+)/[^/]+$", 1).alias("report")
    return read_pages(site_snapshot.spark, *folders).select(report, "page", "json")


def write_dashboard(snapshot: Snapshot, path: str, tz: str = "UTC") -> DataFrame:
    """Write each panel to the new folder `<path>/<panel>` and return the rows of all panels."""
    panel_rows = reports.dashboard(
        snapshot.pull_requests, snapshot.commits, snapshot.reviews, tz
    )
    panel_names = snapshot.spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(PANELS))).alias("name")
    )
    panel_rows = panel_rows.withColumnRenamed("panel", "name")
    shape = report_shapes.PANEL
    write_report(rendering.pages(panel_rows, shape.fold(), panel_names), path)
    pages = read_pages(snapshot.spark, *(f"{path}/{panel}" for panel in PANELS))
    panel_pages = pages.withColumn("panel", F.substring_index("folder", "/", -1))
    return shape.rows(panel_pages, "panel").drop("position")
