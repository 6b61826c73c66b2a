"""Test physical plan properties that only matter for large or skewed data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from repotide.graph.edges import Adjacency
from repotide.jobs import ingest, maintenance
from repotide.operators import normalize, reports, review_flow, turnaround
from repotide.plans.catalog import QUERIES
from repotide.schemas import COMMIT_PAGES
from repotide.scope import Scope
from repotide.session import enable_skew_join_optimization
from repotide.sources.landing import Landing
from repotide.sources.scratch import Workspace
from repotide.sources.store import Store, open_tables
from tests.support import nothing_is_small, get_executed_plan, rows, settings

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("recent_commits", r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(committed_at"),
        (
            "stale_unmerged_pull_requests",
            r"PushedFilters: \[[^\]]*LessThan\(created_at",
        ),
        ("turnaround_by_repo", r"PushedFilters: \[[^\]]*In\(state"),
        ("weekly_commits", r"ReadSchema: struct<committed_at:timestamp>"),
        ("top_commit_authors", r"TakeOrderedAndProject"),
        ("repo_top_contributors", r"WindowGroupLimit .* 20, Partial"),
        ("turnaround_by_repo", r"WindowGroupLimit .* 2, Partial"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(
    spark, data_dir, name, expected
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(
            expected, get_executed_plan(QUERIES[name](spark, f"{data_dir}/sf0.001"))
        )


@pytest.mark.parametrize(
    ("operator", "partitions"),
    [
        (turnaround.review_qualification, "8"),
        (turnaround.review_qualification, "2048"),
        (review_flow.pr_cycle_stages, "8"),
        (review_flow.pr_cycle_stages, "2048"),
        (review_flow.reviewer_responsiveness, "8"),
        (normalize.reviews_for_pull_requests, "8"),
    ],
)
def test_skew_join_splits_hot_pull_request_partition(spark, operator, partitions):
    prs_df = spark.range(3000).selectExpr(
        "concat('o/', id % 3) AS repo",
        "id AS number",
        "'ann' AS author",
        "timestamp_seconds(0) AS created_at",
        "timestamp_seconds(100000) AS merged_at",
    )
    reviews_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "concat('o/', id % 3) AS repo",
        "if(id % 3 = 0, 0, id % 3000) AS pr_number",
        "md5(string(id)) AS reviewer",
        "timestamp_seconds(id) AS submitted_at",
        "'APPROVED' AS state",
    )
    conf = AGGRESSIVE_SKEW_JOIN_CONF | {"spark.sql.shuffle.partitions": partitions}
    with nothing_is_small(spark), settings(spark, conf):
        result_df = operator(prs=prs_df, reviews=reviews_df)
        result_df.collect()
        assert "skew=true" in get_executed_plan(result_df)


def shuffled_scans(plan):
    """Return the plan's bucketed table scans whose output is shuffled before any join."""
    ancestors, shuffled = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        ancestors = [
            *(ancestor for ancestor in ancestors if ancestor[0] < depth),
            (depth, node),
        ]
        matches = (
            re.match(r"Exchange|\w*Join", name) for _, name in reversed(ancestors)
        )
        nearest_operator = next(filter(None, matches), [None])[0]
        if "Bucketed: " in node and nearest_operator == "Exchange":
            shuffled.append(node)
    return shuffled


def test_loads_and_reads_do_not_shuffle_bucketed_store(
    spark, data_dir, tmp_path, written_plans
):
    landing = Landing(spark, f"{data_dir}/sf0.001")
    store = Store(spark, str(tmp_path)).create(seed=open_tables(spark, landing.folder))
    maintenance.compact_reviews(store)
    maintenance.compact_tables(store)
    written_plans.clear()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for run in landing.finished_runs()[:3]:
            snapshot = ingest.load_runs(landing, store, [run], dedupe_reviews=True)
        read_plans = [
            get_executed_plan(df)
            for df in (snapshot.pull_requests, snapshot.weekly_code_stats)
        ]
    assert len(snapshot.paths("pull_requests")) > 2 and not any(
        "Exchange" in plan for plan in read_plans
    )
    assert sum("Bucketed: true" in plan for plan in written_plans) == 3 * 4
    shuffled = [scan for plan in written_plans for scan in shuffled_scans(plan)]
    assert shuffled and all("isnull(submitted_at" in scan for scan in shuffled)


@pytest.mark.parametrize("name", ["stream_code_churn", "stream_review_turnaround"])
def test_view_shuffles_large_state_only_for_bucketing(
    spark, data_dir, written_plans, name
):
    with nothing_is_small(spark):
        QUERIES[name](spark, f"{data_dir}/sf0.001")
    assert sum("Bucketed: true" in plan for plan in written_plans) >= 2
    assert not any(map(shuffled_scans, written_plans))


def test_dashboard_scans_each_table_once(spark, data_dir):
    snapshot = open_tables(spark, f"{data_dir}/sf0.001")
    dashboard_df = reports.dashboard(
        snapshot.pull_requests, snapshot.commits, snapshot.reviews
    )
    assert get_executed_plan(dashboard_df).count("FileScan") == 3


def test_owner_filter_is_pushed_down_to_scans(spark, data_dir):
    input_dir = f"{data_dir}/sf0.001"
    scope = Scope(owner="acme")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        store_plan = get_executed_plan(
            open_tables(spark, input_dir).within(scope).commits
        )
        landing_plan = get_executed_plan(
            Landing(spark, input_dir, scope).read(COMMIT_PAGES)
        )
    assert (
        "StringStartsWith(repo,acme/)" in store_plan
        and "EqualTo(org,acme)" in landing_plan
    )


def test_warns_when_session_config_prevents_skew_detection():
    conf = {
        "spark.sql.shuffle.partitions": "8000",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    with pytest.warns(UserWarning, match="accurateBlockSkewedFactor"):
        enable_skew_join_optimization(SimpleNamespace(conf=conf))


def test_high_degree_node_is_split_across_partitions_and_joins_each_edge_once(spark):
    edges_df = spark.range(0, 24_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 1000 + 1) AS src", "id AS dst"
    )
    node_values_df = spark.range(1001).selectExpr("id AS node", "-id AS value")
    with nothing_is_small(spark), Workspace(spark, "hub") as workspace:
        joined_df = Adjacency(workspace, edges_df).carrying(node_values_df)
        assert rows(joined_df.select("dst", -F.col("value"))) == rows(
            edges_df.select("dst", "src")
        )
        partition_sizes = rows(
            joined_df.groupBy(F.spark_partition_id()).count().select("count")
        )
    assert partition_sizes[-1][0] < 24_000 / 6
