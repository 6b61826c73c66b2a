"""Tests for suffix sorting against `sorted`, and passage removal against a brute-force reference."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repotide.llm import queries
from repotide.llm.prefix_hashes import RollingHasher
from repotide.llm.repeated_passages import remove_repeated_passages
from repotide.llm.suffix_sort import sort_suffixes
from repotide.llm.tables import read_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows


def without_repeats(texts, window_size):
    """Yield each text's removed byte spans and remaining bytes, by counting every window."""
    corpus = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + window_size] for i in range(len(data) - window_size + 1)]
        for data in corpus
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows in zip(corpus, windows):
        duplicate_mask = np.zeros(len(data), bool)
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            duplicate_mask[start : start + window_size] = True
        spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield [(span[0], span[-1] + 1) for span in spans], kept_bytes


def assert_matches_reference(result, texts, window_size):
    expected = dict(zip(texts, without_repeats(texts, window_size)))
    actual = result.select("text", "removed", "kept_bytes").collect()
    assert len(actual) == len(texts)
    for text, removed_spans, kept_bytes in actual:
        assert ([tuple(span) for span in removed_spans], bytes(kept_bytes)) == expected[
            text
        ]


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.sampled_from([0, 1, 255]), max_size=70).map(bytes), st.booleans())
def test_sorts_suffixes_despite_hash_collisions(data, force_collisions):
    starts = np.arange(len(data) + 1)
    ends = np.full(len(data) + 1, len(data))
    suffix_array = sort_suffixes(
        data, starts, ends, [RollingHasher(primes=(3, 3))] * force_collisions
    )
    suffixes = [data[start:] for start in suffix_array.order]
    assert suffixes == sorted(data[start:] for start in starts)
    assert suffix_array.shares.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(suffixes)),
    ]


@pytest.mark.parametrize(
    ("window", "bucket_rows"), [(1, 512), (13, 2), (30, 1), (30, 512)]
)
def test_spliced_and_periodic_texts_match_brute_force(spark, window, bucket_rows):
    rng = random.Random(window)
    source_text = "".join(rng.choices("abé", k=300))

    def generate_fragment():
        start = rng.randrange(len(source_text))
        noise = "".join(rng.choices("abcdé", k=rng.randrange(30)))
        return rng.choice(
            [source_text[start : start + rng.randrange(50)], noise, noise[:3] * 12]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(6)))
        for _ in range(120)
    ]
    assert_matches_reference(
        remove_repeated_passages(documents(spark, texts), window, bucket_rows),
        texts,
        window,
    )


def test_matches_require_full_window_and_respect_document_boundaries(spark):
    exact = generate_text(1, 200)[:400]
    short = generate_text(2, 200)[:399]
    split_text = generate_text(3, 200)[:600]
    texts = [
        f"<{exact}>",
        f"[{exact}]",
        f"<{short}>",
        f"[{short}]",
        "x" * 400,
        "y" * 401,
    ]
    texts += [
        split_text[:300],
        split_text[300:],
        split_text,
        f"é{exact[:399]}",
        f"©{exact[:399]}",
    ]
    actual = (
        remove_repeated_passages(documents(spark, texts))
        .orderBy("doc_id")
        .select("kept_text")
        .collect()
    )
    assert [row.kept_text for row in actual] == [
        "<>",
        "[]",
        *texts[2:5],
        "",
        *texts[6:9],
        *"�" * 2,
    ]


def test_handles_frequent_passage_and_long_periodic_text(spark):
    passage = generate_text("common", 90)
    texts = [
        generate_text(i, 70) + passage * (i % 3 == 0) + generate_text(-i - 1, 9)
        for i in range(150)
    ]
    texts += ["ab" * 200_000, generate_text("long", 30_000) + passage]
    assert_matches_reference(
        remove_repeated_passages(documents(spark, texts), bucket_rows=20), texts, 400
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    result = remove_repeated_passages(
        make_edge_case_documents(spark, "removed", "kept_bytes", "kept_text")
    )
    assert_input_preserved(result)
    assert_matches_reference(result, [row[1] for row in EDGE_CASE_ROWS], 400)
    assert (
        remove_repeated_passages(documents(spark, [])).select("kept_text").count() == 0
    )


def test_sample_corpus_matches_brute_force(spark, data_dir):
    doc_ids, texts = zip(
        *rows(read_documents(spark, f"{data_dir}/sf0.001").select("doc_id", "text"))
    )
    assert rows(queries.removed_passages(spark, f"{data_dir}/sf0.001")) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, without_repeats(texts, 400)
        )
        for size in [len(text.encode())]
    ]
