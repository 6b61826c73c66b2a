"""Tests that tables that grow with the input are not broadcast, even when their files are small."""

import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from repotide.graph.communities import communities
from repotide.operators import merge
from repotide.plans.catalog import QUERIES
from repotide.schemas import ARRIVAL_ORDER
from repotide.sources.scratch import write_and_read
from repotide.sources.store import open_tables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_df,
    get_executed_plan,
    rows,
    write_export,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("small-files"), **generate_edge_case_tables(seed=2)
    )


def get_broadcast_join_keys(*plans):
    """Return the left-side join key columns of all broadcast hash joins in the plans."""
    joins = re.findall(r"BroadcastHashJoin \[(.*?)\]", "\n".join(plans))
    return set(re.findall(r"(\w+)#\d+", " ".join(joins)))


def test_churn_per_commit_avoids_broadcast_join(spark, folder):
    result = QUERIES["churn_per_commit"](spark, folder)
    assert_matches_sql(result, "churn_per_commit", folder)
    assert not get_broadcast_join_keys(get_executed_plan(result))


def test_weekly_stats_upsert_avoids_broadcast_join(spark, tmp_path):
    existing_rows = [("o/a", 1, 1, 1), ("o/a", 2, 2, 2)]
    current = open_tables(
        spark, write_export(tmp_path, weekly_code_stats=existing_rows)
    ).weekly_code_stats
    arrival_columns = {name: F.lit(1) for name in ARRIVAL_ORDER}
    batch = current.withColumns({"week_ts": F.col("week_ts") + 1, **arrival_columns})
    merged = merge.upsert_weekly_stats(current, batch).select("week_ts", "additions")
    assert rows(merged) == [(1, 1), (2, 1), (3, 2)]
    assert not get_broadcast_join_keys(get_executed_plan(merged))


def test_report_publishing_avoids_broadcasting_weekly_stats(
    spark, folder, written_plans
):
    pages = QUERIES["collect_and_publish_reports"](spark, folder)
    assert len(rows(pages.select("report").distinct())) == 7
    assert written_plans and "week_ts" not in get_broadcast_join_keys(*written_plans)


def test_community_detection_avoids_broadcast_join(spark, tmp_path, written_plans):
    edge_rows = [*combinations(range(4), 2), *combinations(range(4, 8), 2), (0, 4)]
    edges = write_and_read(
        make_df(spark, "src bigint, dst bigint", edge_rows), f"{tmp_path}/edges"
    )
    community_members = (
        communities(edges).groupBy("group").agg(F.sort_array(F.collect_list("node")))
    )
    assert rows(community_members.drop("group")) == [([0, 1, 2, 3],), ([4, 5, 6, 7],)]
    assert not get_broadcast_join_keys(*written_plans)
