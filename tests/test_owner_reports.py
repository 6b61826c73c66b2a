"""Tests for per-owner reports: table scan counts and edge-case rows. All data is synthetic."""

from repotide.jobs import publish, publish_owners
from repotide.plans.catalog import QUERIES
from repotide.scope import Scope
from repotide.sources.store import open_tables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    commit,
    get_executed_plan,
    pr,
    review,
    rows,
    settings,
    write_export,
)


def test_owner_reports_share_table_scans(spark, tmp_path, written_plans):
    folder = write_export(tmp_path, **generate_edge_case_tables(seed=2))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        metrics_df = QUERIES["publish_owner_reports"](spark, folder)
    assert_matches_sql(metrics_df, "publish_owner_reports", folder)
    plans = "\n".join(written_plans)
    tables = ("reviews", "commits", "pull_requests")
    assert [plans.count(f"/{table}.parquet") for table in tables] == [2, 3, 4]
    assert get_executed_plan(metrics_df).count("FileScan") == 1


def test_owner_reports_match_store_reports_with_nulls_and_duplicates(spark, tmp_path):
    names = [None, None, "unknown", "", "ci[bot]", "bo", "bo"]
    export = write_export(
        tmp_path / "export",
        pull_requests=[pr(1, author=name) for name in names],
        commits=[*(commit(1, author=name) for name in names), commit(2, repo=None)],
        reviews=[
            *(review(1, name, at()) for name in names),
            review(1, None, None, repo="r/a"),
        ],
        weekly_code_stats=[("w/a", 0, 1, 2)],
    )
    snapshot = open_tables(spark, export)
    owner_reports = publish_owners.publish_owner_reports(snapshot, f"{tmp_path}/owners")
    scoped_reports = publish.publish_reports(
        snapshot.within(Scope("o")), f"{tmp_path}/alone"
    )
    pages_df = publish_owners.read_owner_pages(owner_reports, "o")
    assert rows(
        pages_df.selectExpr("replace(report, '_', '-')", "page", "json")
    ) == rows(publish.read_published_pages(scoped_reports))
    metrics_df = publish_owners.extract_owner_metrics(
        publish_owners.read_owner_pages(owner_reports)
    )
    commit_counts_df = metrics_df.filter("section = 'commit_count'").select(
        "owner", "value"
    )
    assert rows(commit_counts_df) == [(None, 1), ("o", 7), ("r", 0), ("w", 0)]
    assert (
        rows(
            publish_owners.extract_owner_metrics(
                publish_owners.read_owner_pages(owner_reports, "nobody")
            )
        )
        == []
    )
