"""Tests for toxicity holdout accuracy, features and label leakage. All insults are synthetic."""

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from repotide.llm import queries
from repotide.llm.tables import read_labels
from repotide.llm.toxicity import train_toxicity
from repotide.llm.toxicity_features import ToxicityFeatureExtractor
from tests.llm.corpora import (
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, rows

LABELS_DDL = "doc_id bigint, toxic int"


def generate_toxic_text(seed):
    return f"{generate_text(seed, 30)} quux{seed} {generate_text(-seed, 20)} quux{seed + 1}x"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(i) if i % 5 == 0 else generate_text(i, 20 + i % 60)
        for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    labels += [(0, 1), (1, None), (None, 1), (2, 1), (3, 7), (999, 1)]
    return train_toxicity(
        documents(spark, texts), make_df(spark, LABELS_DDL, labels), trees=8
    )


def test_detects_learned_stems_lexicon_insults_and_obfuscation(spark, model):
    obfuscated_text = f"1d10t and l.o.s.e.r {generate_text(1002)}"
    toxic_texts = [
        generate_toxic_text(1000),
        f"You stupid idiot. {generate_text(1001, 40)}",
        obfuscated_text,
    ]
    scored = model.score(
        documents(
            spark, [*toxic_texts, generate_text(1003), "Scumbling is a way to paint."]
        )
    )
    assert [row.score >= 0.5 for row in scored.orderBy("doc_id").collect()] == [
        1,
        1,
        1,
        0,
        0,
    ]


def test_each_toxicity_signal_increases_feature_sum():
    extractor = ToxicityFeatureExtractor({})
    filler = " and so on" * 10
    pairs = [
        (f"you idiot{filler}", f"you{filler} idiot"),
        ("HELLO THERE", "hello there"),
        ("hello there!!", "hello there  "),
        ("he11o there", "hello there"),
    ]
    assert all(
        sum(extractor(with_signal)) > sum(extractor(baseline))
        for with_signal, baseline in pairs
    )


def test_handles_edge_case_rows_and_empty_tables(spark, model):
    docs = make_edge_case_documents(spark, "score", "rawPrediction")
    scored = model.score(docs)
    assert_input_preserved(scored)
    assert all(0 <= row.score < 0.5 for row in scored.collect())
    assert model.score(documents(spark, [])).select("score").count() == 0

    small_model = train_toxicity(
        docs, make_df(spark, LABELS_DDL, [(1, 0), (2, 1), (5, 1), (6, 0)]), trees=1
    )
    assert all(0 <= row.score <= 1 for row in small_model.score(docs).collect())


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(0, 1), (1, 1)], 1.0)])
def test_falls_back_to_prior_when_class_is_missing(spark, labels, score):
    docs = documents(spark, [generate_text(0), generate_text(1)])
    scored = train_toxicity(docs, make_df(spark, LABELS_DDL, labels)).score(docs)
    assert rows(scored.select("score")) == [(score,)] * 2


def test_holdout_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    true_labels = {
        row.doc_id: row.toxic
        for row in read_labels(spark, f"{data_dir}/sf0.1").collect()
    }
    corrupted_labels = [
        toxic ^ is_held_out(doc_id) for doc_id, toxic in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "toxic": corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{data_dir}/sf0.1/documents.parquet", tmp_path)
    scored = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored)
    holdout = [
        (row, true_labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives = sum(row.predicted and toxic for row, toxic in holdout)
    assert true_positives >= 0.93 * sum(toxic for _, toxic in holdout)
    assert true_positives >= 0.93 * sum(row.predicted for row, _ in holdout)
    assert sum((row.score - toxic) ** 2 for row, toxic in holdout) < 0.015 * len(
        holdout
    )
