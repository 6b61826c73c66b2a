"""Tests for text metrics against a Python reference, and for rule cascade order and results."""

import random
from collections import Counter

from pyspark.sql import functions as F

from repotide.llm import queries
from repotide.llm.quality_rules import (
    TEXT_METRICS,
    apply_rules,
    plan_cascade,
    standard_rules,
    text_metrics,
)
from repotide.llm.tables import read_labels
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import get_executed_plan, rows


def compute_text_stats(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_numbered_documents(spark, count):
    return spark.range(0, count, 1, 1).selectExpr(
        "id", "id AS doc_id", "string(id) AS text"
    )


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "a ",
        "b\n",
        "#\t",
        "\n",
        " \n",
        "é ",
        "\U0001f600\x0b",
        "\r",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        "a a a a a",
        "a a a a a a",
        generate_text(0, 5000) * 2,
        *(row[1] for row in EDGE_CASE_ROWS),
    ]
    metrics_df = documents(spark, texts).withColumns(text_metrics())
    assert rows(metrics_df.select("doc_id", *TEXT_METRICS)) == [
        (doc_id, *compute_text_stats(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_flags_its_defect_and_accepts_clean_text(spark):
    words = generate_text(1).split()
    bad_text_by_rule = {
        "too_few_words": " ".join(words[:9]),
        "repeated_phrases": " ".join(words + words[:10]),
        "repeated_lines": generate_text(1)
        + "".join(f"\nmenu\nmenu\nmenu\n{word}" for word in words[:9]),
        "many_symbols": " | ".join(words),
        "odd_word_length": " ".join(word * 8 for word in words),
        "few_letters": " ".join(map(str, range(10**5, 10**5 + 50))),
        "shouting": generate_text(1).upper(),
        "many_exclamations": "!! ".join(words),
        "trailing_ellipses": "...\n".join(words),
        "placeholder_text": "Lorem ipsum " + generate_text(1),
    }
    rules = standard_rules()
    docs = documents(
        spark, [generate_text(1), " ".join(words[:10]), *bad_text_by_rule.values()]
    )
    clean_row, min_length_row, *bad_rows = (
        docs.withColumns(rules).orderBy("doc_id").collect()
    )
    assert list(bad_text_by_rule) == list(rules)
    assert not any(clean_row[name] or min_length_row[name] for name in rules)
    assert all(row[name] for name, row in zip(bad_text_by_rule, bad_rows))
    assert rows(apply_rules(docs).filter("kept").select("doc_id")) == [(0,), (1,)]


def test_cascade_orders_cheap_selective_rules_first_and_redundant_rules_last(spark):
    docs = make_numbered_documents(spark, 400)
    slow_predicate = F.sha2(F.repeat("text", 200_000), 512) != ""
    rules = {
        "never": F.col("id") < 0,
        "slow and redundant": slow_predicate & (F.col("id") % 2 == 0),
        "slow": slow_predicate & (F.col("id") % 5 == 0),
        "cheap": F.col("id") % 2 == 0,
    }
    plan = plan_cascade(docs, rules)
    assert [step.rule for step in plan] == [
        "cheap",
        "slow",
        "never",
        "slow and redundant",
    ]
    assert [step.selectivity for step in plan] == [0.5, 0.2, 0.0, 0.5]


def test_cascade_short_circuits_on_first_rejection(spark):
    docs = make_numbered_documents(spark, 10)
    fails_if_reached = F.when(F.col("id") < 5, F.raise_error("reached")).otherwise(
        F.col("id") == 9
    )
    rules = {
        "first": F.col("id") < 5,
        "second": fails_if_reached,
        "null": F.lit(None) == 1,
    }
    results = apply_rules(docs, rules, sample_rows=0).orderBy("id").collect()
    assert [row.rejected_by for row in results] == ["first"] * 5 + [None] * 4 + [
        "second"
    ]


def test_handles_edge_case_rows_and_empty_tables(spark):
    result = apply_rules(make_edge_case_documents(spark, "kept", "rejected_by"))
    assert_input_preserved(result)
    assert all(row.kept == bool(split_words(row.text)) for row in result.collect())
    assert apply_rules(documents(spark, [])).select("kept").count() == 0


def test_filters_sample_corpus_without_shuffle_or_python_udfs(spark, data_dir):
    result = queries.rule_results(spark, f"{data_dir}/sf0.01")
    assert "Exchange" not in get_executed_plan(
        result
    ) and "Python" not in get_executed_plan(result)
    labeled_rows = result.join(
        read_labels(spark, f"{data_dir}/sf0.01"), "doc_id"
    ).collect()
    assert not any(
        row.kept for row in labeled_rows if row.base_failed or not row.quality
    )
    assert all(row.kept for row in labeled_rows if row.quality and not row.base_failed)
