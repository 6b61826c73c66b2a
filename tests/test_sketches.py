"""Test sketch-based estimates against exact results."""

import math
from collections import Counter

import pytest

from repotide.operators import sketches
from repotide.plans import people, reviewing
from repotide.plans.sql import load_statement
from repotide.schemas import PULL_REQUESTS, REVIEWS
from tests.awkward import generate_edge_case_tables
from tests.support import open_duckdb, make_df, rows, write_export


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, data_dir, tmp_path):
    if request.param == "sample":
        return f"{data_dir}/sf0.1"
    return write_export(
        tmp_path,
        **(generate_edge_case_tables(seed=4) if request.param == "awkward" else {}),
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    groups = open_duckdb(folder).sql(f"""
        SELECT metric, coalesce(month, 'all'), list(seconds ORDER BY seconds)
        FROM (
          SELECT 'lead_time' AS metric, repo, number, lead_seconds AS seconds
          FROM ({load_statement("pr_lead_times")})
          UNION ALL
          SELECT 'turnaround', repo, number, turnaround_seconds FROM ({load_statement("pr_turnaround")})
        )
        JOIN (SELECT *, strftime(created_at, '%Y-%m') AS month FROM pull_requests)
          USING (repo, number)
        GROUP BY metric, ROLLUP (month)
    """)
    exact = {(metric, month): values for metric, month, values in groups.fetchall()}
    actual = rows(reviewing.approx_duration_percentiles(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*key, p) for key in exact for p in (50, 90, 99)
    )
    for metric, month, percentile, size, estimate in actual:
        values = exact[metric, month]
        assert size == len(values)
        min_rank = max(1, math.floor((percentile - 0.5) * size / 100))
        max_rank = math.ceil((percentile + 0.5) * size / 100)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_active_contributor_estimates_are_within_five_percent(spark, folder):
    exact = open_duckdb(folder).sql(f"""
        WITH days AS (SELECT committed_at::DATE AS day, author FROM ({load_statement("human_commits")}))
        SELECT last_day, width, count(*), count(DISTINCT author)
        FROM (SELECT DISTINCT day AS last_day, unnest([1, 30, 90]) AS width FROM days)
        JOIN days ON day <= last_day AND day > last_day - width
        GROUP BY ALL ORDER BY ALL
    """)
    actual = rows(people.approx_active_contributors(spark, folder))
    for (*window, estimate), (*expected, exact_count) in zip(
        actual, exact.fetchall(), strict=True
    ):
        assert window == expected
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_heavy_hitters(actual, counts):
    exact_total = counts.total()
    assert {name for name, n in counts.items() if n >= 0.005 * exact_total} <= {
        r[0] for r in actual
    }
    for name, estimate, total in actual:
        assert total == exact_total
        assert counts[name] >= 0.004 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_dominant_contributors(spark, folder):
    actual = rows(people.approx_dominant_contributors(spark, folder))
    db = open_duckdb(folder)
    sources = {
        "commits": "author FROM commits",
        "prs": "author FROM pull_requests",
        "reviews": "reviewer FROM reviews",
    }
    for section, source in sources.items():
        counts = Counter(name for (name,) in db.sql(f"SELECT {source}").fetchall())
        assert_heavy_hitters([row[1:] for row in actual if row[0] == section], counts)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    commits_df = spark.range(400_000).selectExpr(
        "'o/a' AS repo",
        "CASE WHEN id % 200 = 0 THEN 'at the limit' WHEN id % 260 = 1 THEN 'below it'"
        " ELSE string(id) END AS author",
    )
    empty_dfs = make_df(spark, PULL_REQUESTS), make_df(spark, REVIEWS)
    actual = rows(
        sketches.approx_dominant_contributors(commits_df, *empty_dfs).drop("section")
    )
    assert [row[0] for row in actual] == ["at the limit"]
    assert_heavy_hitters(actual, Counter(commits_df.toArrow()["author"].to_pylist()))
