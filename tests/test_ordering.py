"""Tests for row numbering and quantiles against reference results computed in Python."""

import math
import random
import statistics

import pyarrow.parquet as pq

from repotide.operators import ordering
from repotide.operators.rolling import rolling_lead_time_trend
from tests.support import make_df, rows, settings


def test_row_numbers_and_output_files_follow_global_sort_order(spark, tmp_path):
    rng = random.Random(0)
    values = [(rng.randrange(3), f"{rng.choice('aZé😀ｚ')}{i}") for i in range(3000)]
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "150",
    }
    with settings(spark, small_files_conf):
        unsorted_df = make_df(spark, "week int, name string", values).repartition(5)
        numbered_rows = rows(
            ordering.number_rows(unsorted_df, ["week", "name"], f"{tmp_path}/out")
        )
    assert numbered_rows == [
        (position, *value) for position, value in enumerate(sorted(values), 1)
    ]

    files = sorted((tmp_path / "out").glob("*.parquet"))
    assert len(files) > 16
    file_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert file_rows == sorted(values)


def test_quantiles_are_exact_with_ties_negatives_and_skew(spark):
    rng = random.Random(1)
    groups = {
        "hot": [round(rng.lognormvariate(10, 2)) - 90_000 for _ in range(5000)],
        "tied": [86_400] * 7 + [86_399] * 7,
        "single": [-5],
        "far apart": [-(10**9), 10**9 + 1],
    }
    durations_df = make_df(
        spark,
        "name string, seconds bigint",
        [(name, s) for name in groups for s in groups[name]],
    )
    assert rows(ordering.median_seconds(durations_df, ["name"], "seconds")) == sorted(
        (name, len(values), statistics.median(values))
        for name, values in groups.items()
    )

    percents = (1, 50, 90, 100)
    ranks = {f"p{percent}": ordering.percentile_rank(percent) for percent in percents}
    percentiles = rows(
        ordering.seconds_at_ranks(durations_df, ["name"], "seconds", ranks)
    )
    assert len(percentiles) == len(groups)
    for name, size, *actual in percentiles:
        assert actual == [
            sorted(groups[name])[math.ceil(p * size / 100) - 1] for p in percents
        ]


def test_rolling_medians_are_exact_with_skewed_daily_volume(spark):
    prs_df = spark.range(0, 300_000, numPartitions=7).selectExpr(
        "'o/hot' AS repo",
        "if(id < 100, id % 10, id % 3 + 2) * 12 AS day",
        "pmod(xxhash64(id), 500000) - 9000 AS seconds",
        "timestamp_seconds(day * 86400) AS merged_at",
        "timestamp_seconds(day * 86400 - seconds) AS created_at",
    )
    merges = prs_df.select("day", "seconds").toArrow().to_pandas()
    actual = rows(rolling_lead_time_trend(prs_df).select("merge_date", "median_hours"))
    assert [hours for _, hours in actual] == [
        merges.seconds[merges.day.between(day - 29, day)].median() / 3600
        for day in range(0, 120, 12)
    ]
