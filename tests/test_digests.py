"""Tests that digests within one refresh reuse the store's aggregates. All rows are synthetic."""

from repotide.jobs import ingest
from repotide.jobs.tallies import DigestAggregates
from repotide.plans.catalog import QUERIES
from repotide.schemas import COMMITS, REVIEWS
from repotide.sources.landing import Landing
from repotide.sources.scratch import Workspace
from repotide.sources.store import Store
from tests.support import (
    assert_matches_sql,
    at,
    commit,
    commit_record,
    make_df,
    pull_record,
    response,
    review,
    review_record,
    rows,
    settings,
    write_export,
)


def test_refresh_aggregates_stored_reviews_and_commits_once(
    spark, tmp_path, written_plans
):
    runs = [at(days=1), at(days=2)]
    folder = write_export(
        tmp_path,
        reviews=[review(1, "bo", at())] * 2,
        commits=[commit("stored")],
        collection_runs=[(run, 30) for run in runs],
        pull_pages=[response([pull_record(1)], run) for run in runs],
        review_pages=[response([review_record("al")], run) for run in runs],
        commit_pages=[response([commit_record(f"day{run.day}")], run) for run in runs],
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result = QUERIES["refresh_with_digests"](spark, folder)
    assert_matches_sql(result, "refresh_with_digests", folder)
    scans = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    assert sum("/reviews.parquet" in scan for scan in scans) == 1
    assert (
        sum("/commits.parquet" in scan and "committed_at" in scan for scan in scans)
        == 1
    )


def test_shared_aggregates_match_recompute_for_empty_appended_and_overwritten_tables(
    spark, tmp_path
):
    batch = ingest.Batch(Landing(spark, str(tmp_path)), [])
    update = Store(spark, f"{tmp_path}/store").create().update()
    reviewers = [None, None, "unknown", "", "bo", "bo"]
    timestamps = [None, at(seconds=-1), at(), at(), at(days=-30_000, hours=5)]
    edge_case_rows = {
        REVIEWS: [review(1, reviewer, None) for reviewer in reviewers],
        COMMITS: [commit("repeated", timestamp) for timestamp in timestamps],
    }
    with Workspace(spark, "tallies") as workspace:
        aggregates = DigestAggregates(workspace)

        def assert_digest_matches_recompute():
            actual = ingest.build_digest(batch, [], update.state(), aggregates)
            assert rows(actual) == rows(ingest.build_digest(batch, [], update.state()))

        assert_digest_matches_recompute()
        for write, start in [(update.add, 0), (update.add, 1), (update.replace, 3)]:
            for table, table_rows in edge_case_rows.items():
                write(table, make_df(spark, table, table_rows[start:]))
            assert_digest_matches_recompute()
