"""Test the pipeline per stage and end to end on injected and edge-case rows. `TOKEN` is fake."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from repotide.llm import queries
from repotide.llm.tables import read_documents, read_labels
from repotide.llm.tokens import read_tokenizer
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import make_df, rows

TOKEN = "9f2c4e7a1b3d5f60718293a4b5c6d7e8f9012345"
RESULT_COLUMNS = (
    "score",
    "kept",
    "keeper",
    "secrets",
    "redacted_text",
    "size",
    "copies",
    "epoch",
)


@pytest.fixture(scope="module")
def unlabelled(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("unlabelled")
    make_df(spark, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


def test_filters_deduplicates_and_redacts_injected_documents(spark, data_dir, tmp_path):
    sample = read_documents(spark, f"{data_dir}/sf0.001")
    original = generate_text("original", 300)
    injected = {
        1000: original,
        1001: original,
        1002: original.replace(original.split()[150], "changed", 1),
        1003: generate_text("junk").upper().replace(" ", "!! "),
        1004: f'{generate_text("before")} token = "{TOKEN}" {generate_text("after")}',
        1005: None,
    }
    docs = sample.union(documents(spark, list(injected.items()), sources=["planted"]))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    read_labels(spark, f"{data_dir}/sf0.001").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    pieces = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("doc_id >= 1000").collect()
    )
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER))
    packed_counts = Counter(
        (piece.doc_id, tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist()))
        for piece in pieces
    )
    assert packed_counts == {
        (1000, original): 2,
        (1004, injected[1004].replace(TOKEN, "[REDACTED]")): 2,
    }


def test_stages_preserve_columns_of_edge_case_rows(spark, unlabelled):
    docs = make_edge_case_documents(spark, *RESULT_COLUMNS)
    input_rows = rows(docs)
    *preprocessing_stages, (_, pack) = corpus_pipeline.STAGES
    results = [stage(spark, docs, unlabelled) for _, stage in preprocessing_stages]
    assert all(result.dtypes == docs.dtypes for result in results)
    filtered, deduplicated, redacted, mixed = map(rows, results)
    assert filtered == [row for row in input_rows if split_words(row[1])]
    assert deduplicated == list(dict.fromkeys(input_rows))
    assert redacted == input_rows
    assert set(mixed) == set(filtered) and len(filtered) < len(mixed) <= 2 * len(
        filtered
    )
    assert pack(spark, docs, unlabelled).filter("piece = 0").count() == len(input_rows)


def test_redaction_updates_n_chars(spark, unlabelled):
    docs = documents(spark, [f"token={TOKEN}"])
    redacted = corpus_pipeline.redact_secrets(spark, docs, unlabelled)
    assert rows(redacted.select("text", "n_chars")) == [("token=[REDACTED]", 16)]


def test_empty_corpus_produces_no_sequences(spark, unlabelled):
    assert corpus_pipeline.run(spark, unlabelled).count() == 0
