"""Report queries. Each writes its JSON output and returns the rows read back from it."""

from pyspark.sql import DataFrame, SparkSession

from repotide.jobs import publish, publish_owners
from repotide.operators import churn
from repotide.plans.inputs import open_input_tables
from repotide.sources.scratch import new_scratch_path


def _write_report(
    report: publish.Report, spark: SparkSession, folder: str
) -> DataFrame:
    return report.write(
        open_input_tables(spark, folder),
        new_scratch_path(spark, f"report-{report.name}"),
    )


def report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report pull request count, commit count and mean lead time."""
    return _write_report(publish.SUMMARY, spark, folder)


def report_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    """Report weekly commit counts and the top 10 reviewers by review count."""
    return _write_report(publish.TIMESERIES, spark, folder).select(
        "section", "position", "label", "count"
    )


def report_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Report commit counts by UTC weekday and hour."""
    return _write_report(publish.HEATMAP, spark, folder).drop("position")


def report_pr_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Report merged pull request counts in six lead-time buckets."""
    return _write_report(publish.PR_DISTRIBUTION, spark, folder).select(
        "bucket", "position", "count"
    )


def report_review_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Report mean hours from creation to first qualifying review, per repo and overall."""
    return _write_report(publish.REVIEW_TURNAROUND, spark, folder).drop("position")


def report_code_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines added and deleted per week across all repos."""
    weekly_churn = _write_report(publish.CODE_CHURN, spark, folder)
    return weekly_churn.select("position", "week", "additions", "deletions")


def report_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top 20 contributors by commits, by pull requests and by non-bot reviews."""
    contributors = _write_report(publish.CONTRIBUTORS, spark, folder).withColumnRenamed(
        "label", "name"
    )
    return contributors.select("section", "position", "name", "count")


def publish_owner_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven reports for each owner and return the metrics from the published JSON."""
    site_dir = new_scratch_path(spark, "owner-site")
    edition = publish_owners.publish_owner_reports(
        open_input_tables(spark, folder), site_dir
    )
    return publish_owners.extract_owner_metrics(
        publish_owners.read_owner_pages(edition)
    )


def dashboard_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return all dashboard chart data from a single store snapshot."""
    return publish.write_dashboard(
        open_input_tables(spark, folder), new_scratch_path(spark, "dashboard")
    )


def export_ordered_weekly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Export all weekly line counts to files globally sorted by time, and assign row numbers."""
    stats = open_input_tables(spark, folder).weekly_code_stats
    return churn.export_ordered_weekly_stats(
        stats, new_scratch_path(spark, "weekly-stats")
    )
