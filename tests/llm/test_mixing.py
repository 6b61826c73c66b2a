"""Test source mixing against hand-computed targets and check sampling properties."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from repotide.llm import queries
from repotide.llm.mixing import assign_round_robin_weights, mix_sources, explode_epochs
from tests.llm.corpora import (
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import make_df, get_executed_plan, rows


def weights(spark, **source_weights):
    return make_df(spark, "source string, weight int", source_weights.items())


def group_by_source(mixed):
    grouped = defaultdict(list)
    for row in mixed.collect():
        grouped[row.source].append(row)
    return grouped


def assert_near_targets(mixed):
    for source_rows in group_by_source(mixed).values():
        target, source_size = source_rows[0].target, source_rows[0].source_size
        assert source_size == sum(row.size for row in source_rows)
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row.copies - target // source_size in (0, 1)
            for row in source_rows
            if row.size
        )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = documents(spark, ["x"] * 6, sources=[None, "é", "b", "B", "a10", "a2"])
    assert dict(assign_round_robin_weights(docs, (3, 1, 2)).collect()) == dict(
        zip(["B", "a10", "a2", "b", "é", None], [3, 1, 2] * 2)
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sources = ["a"] * 5 + ["b"] * 25 + ["c"] * 60 + ["unweighted"] * 10
    docs = documents(spark, [generate_text(i, 10) for i in range(100)], sources)
    mixed = mix_sources(docs, weights(spark, a=6, b=2, c=2, absent=9), budget_share=1.5)
    totals = mixed.groupBy("source", "target").agg(
        F.sum(F.col("size") * F.col("copies"))
    )
    assert rows(totals) == [
        ("a", 100, 100),
        ("b", 500, 500),
        ("c", 900, 900),
        ("unweighted", 0, 0),
    ]
    assert rows(explode_epochs(mixed).groupBy("epoch").count()) == [(0, 90), (1, 60)]

    fully_capped = mix_sources(docs, weights(spark, a=1, b=1), budget_share=9)
    assert rows(fully_capped.filter("copies > 0").groupBy("copies").count()) == [
        (2, 30)
    ]


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'hot' AS source"
    )
    quality = F.when(F.col("doc_id") % 2 == 0, 2.0).otherwise(1.0)
    # A sampling key threshold that selects half of the rate-1 rows selects 3/4 of the rate-2 rows.
    first, second = (
        rows(
            mix_sources(df, weights(spark, hot=1), 0.625, quality=quality).filter(
                "copies = 1"
            )
        )
        for df in (docs, docs.repartition(5))
    )
    assert first == second and len(first) == 12_500
    assert sum(row[0] % 2 == 0 for row in first) == pytest.approx(7500, rel=0.02)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "size", "source_size", "target", "copies")
    mixed = mix_sources(
        docs,
        assign_round_robin_weights(docs, (3, 1, 2)),
        1.5,
        quality=F.col("n_chars") - 2,
    )
    assert_input_preserved(mixed)
    assert_near_targets(mixed)
    assert all(row.size == len(split_words(row.text)) for row in mixed.collect())
    assert (
        rows(mixed.filter("source IS NULL").select("target", "copies")) == [(0, 0)] * 3
    )
    empty_docs = documents(spark, [])
    assert (
        mix_sources(empty_docs, assign_round_robin_weights(empty_docs, (1,)))
        .select("copies")
        .count()
        == 0
    )


def test_sample_corpus_meets_targets_without_python_udfs(spark, data_dir):
    mixed = queries.source_mix(spark, f"{data_dir}/sf0.01")
    assert "Python" not in get_executed_plan(mixed)
    assert_near_targets(mixed)
    sources = [source_rows[0] for source_rows in group_by_source(mixed).values()]
    assert all(source.target <= 2 * source.source_size for source in sources)
    total_size = sum(source.source_size for source in sources)
    assert sum(source.target for source in sources) == pytest.approx(1.5 * total_size)
