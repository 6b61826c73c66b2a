"""Test that tables restated by every batch stay bucketed. All test data is synthetic."""

import re
from dataclasses import replace

from repotide.plans.catalog import QUERIES
from repotide.schemas import WEEKLY_CODE_STATS
from repotide.sources.store import RETRACTED, Store
from repotide.streaming.landed import CodeChurn
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    nothing_is_small,
    response,
    rows,
    settings,
    write_export,
)


def test_churn_view_shuffles_seed_and_each_batch_once(spark, tmp_path, written_plans):
    tables = generate_edge_case_tables(seed=2)
    extra_rows = [(f"other/{n}", 0, n, n) for n in range(20_000)]
    tables["weekly_code_stats"] = [*tables["weekly_code_stats"], *extra_rows]
    export_dir = write_export(tmp_path, **tables)
    with settings(spark, {"spark.sql.shuffle.partitions": "6"}):
        result_df = QUERIES["stream_code_churn"](spark, export_dir)
    assert_matches_sql(result_df, "stream_code_churn", export_dir)
    batch_plans = [plan for plan in written_plans if "LeftOuter" in plan]
    assert len(batch_plans) == 3
    assert "\n".join(written_plans).count("Exchange hashpartitioning(repo") == 1 + len(
        batch_plans
    )
    assert all(re.search(r"Exchange .*\n.*partial_max\(", plan) for plan in batch_plans)
    assert (
        spark.conf.get("spark.sql.sources.bucketing.autoBucketedScan.enabled") == "true"
    )


def test_bucketing_preserves_results_with_nulls_and_duplicates(
    spark, tmp_path, monkeypatch
):
    seed_rows = [("o/a", 0, 1, 1)] * 2 + [
        ("o/a", None, 2, 2),
        (None, 0, 3, 3),
        ("o/b", 0, None, 4),
    ]
    pages = [
        response([[0, 5, -5], [None, 6, -6]], at(days=2)),
        response([], at(days=3)),
        *[response([[0, 7, -7], [604800, None, -8]], at(days=1))] * 2,
        response([[0, 9, -9], [None, 1, -1], []], at(days=4)),
        response([[0, 2, -2]], at(days=4), org=None),
    ]
    export_dir = write_export(
        tmp_path, weekly_code_stats=seed_rows, code_frequency_pages=pages
    )
    with nothing_is_small(spark):
        bucketed_rows = rows(QUERIES["stream_code_churn"](spark, export_dir))
    monkeypatch.setattr(CodeChurn, "weeks", replace(CodeChurn.weeks, restated=False))
    assert bucketed_rows == rows(QUERIES["stream_code_churn"](spark, export_dir))


def test_restated_and_regular_tables_return_same_rows(spark, tmp_path):
    table = replace(WEEKLY_CODE_STATS, restated=True)
    update = Store(spark, str(tmp_path)).create([table]).update()
    update.add(
        table,
        make_df(spark, table, [("o/a", week, 0, 0) for week in (None, 1, 2, 3)] * 2),
    )
    update.compact(table)
    for lines in (1, 2):
        changes_df = make_df(
            spark, table, [("o/a", week, lines, 0) for week in (None, 2, 3, 4)]
        )
        update.add(table, changes_df.withColumn(RETRACTED, changes_df.week_ts == 3))
        expected = [
            (None, 0),
            (None, 0),
            (None, lines),
            (1, 0),
            (1, 0),
            (2, lines),
            (4, lines),
        ]
        for table_spec in (table, WEEKLY_CODE_STATS):
            assert (
                rows(update.read(table_spec).select("week_ts", "additions")) == expected
            )
