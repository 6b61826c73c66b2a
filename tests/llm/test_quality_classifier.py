"""Tests for quality classifier holdout accuracy and co-training between feature views."""

import pytest
from pyspark.sql import functions as F

from repotide.llm.quality_classifier import train_quality
from repotide.llm.tables import read_documents, read_labels
from tests.llm.corpora import (
    DOCUMENTS_DDL,
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import make_df, rows

LABELS_DDL = "doc_id bigint, quality int"


def test_co_training_learns_unlabeled_defect(spark):
    def make_generator(transform):
        return (
            lambda seed: f"{generate_text(seed, 5)}\n{transform(generate_text(seed, 144))}\n{generate_text(-seed, 5)}"
        )

    clean, uppercase, piped = map(
        make_generator, (str, str.upper, lambda text: text.replace(" ", " | "))
    )
    doc_specs = [(clean, "press")] * 150 + [(uppercase, "spam")] * 50
    doc_specs += [(clean, "press")] * 300 + [(piped, "spam")] * 100
    doc_rows = [
        (i, generate(i), "en", source, 0)
        for i, (generate, source) in enumerate(doc_specs)
    ]
    docs = make_df(spark, DOCUMENTS_DDL, doc_rows)
    labels = make_df(spark, LABELS_DDL, [(i, int(i < 150)) for i in range(200)])
    test_docs = documents(spark, [clean(1001), piped(1002)], sources=[None])

    def predict_from_content(model):
        return [
            row.content_score > 0.5
            for row in model.score(test_docs).orderBy("doc_id").collect()
        ]

    assert predict_from_content(train_quality(docs, labels, exchanges=0)) == [
        True,
        True,
    ]
    co_trained_model = train_quality(docs, labels, labels_per_exchange=80)
    assert predict_from_content(co_trained_model) == [True, False]
    assert min(co_trained_model.pseudo_labels.values()) >= 100


def test_holdout_accuracy_with_capped_training_sample(spark, data_dir):
    docs, labels = (
        read(spark, f"{data_dir}/sf0.1") for read in (read_documents, read_labels)
    )
    is_held_out = F.col("doc_id") % 3 == 0
    model = train_quality(docs, labels.filter(~is_held_out), max_examples=500)
    predictions = (
        model.score(docs.filter(is_held_out))
        .join(labels, "doc_id")
        .drop("text")
        .collect()
    )
    for quality in (0, 1):
        correct = [row.kept == quality for row in predictions if row.quality == quality]
        assert sum(correct) >= 0.98 * len(correct)
    assert sum((row.score - row.quality) ** 2 for row in predictions) < 0.005 * len(
        predictions
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 1)],
        [(1, 1), (1, 1), (5, 1), (6, 0), (2, 0), (3, None), (None, 1), (9, 0)],
    ],
    ids=["no labels", "one class", "odd labels"],
)
def test_handles_edge_case_rows(spark, labels):
    docs = make_edge_case_documents(spark, "score", "kept")
    model = train_quality(docs, make_df(spark, LABELS_DDL, labels), exchanges=1)
    scored = model.score(docs)
    assert_input_preserved(scored)
    for row in scored.collect():
        assert 0 < row.score < 1 if split_words(row.text) else row.score == 0
    assert model.keep(docs).dtypes == docs.dtypes
    assert rows(model.keep(docs).select("text")) == rows(
        scored.filter("kept").select("text")
    )


def test_handles_empty_tables_and_missing_metadata(spark):
    empty_df = documents(spark, []).select("doc_id", "text")
    assert (
        train_quality(empty_df, make_df(spark, LABELS_DDL))
        .score(empty_df)
        .select("kept")
        .count()
        == 0
    )
