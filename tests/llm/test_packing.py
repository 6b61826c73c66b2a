"""Test token IDs against the reference tokenizer, sum-of-squares bin packing, and round-tripping."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from repotide.llm import queries
from repotide.llm.packing import assemble_sequences, pack_documents, pack_sum_of_squares
from repotide.llm.tables import read_documents
from repotide.llm.tokens import build_encoder, read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(queries.TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_gapless(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_fast_encoder_matches_reference_tokenizer(definition, ids_of):
    rng = random.Random(0)
    encode = build_encoder(definition)
    characters = [chr(code) for code in range(0x2100)]
    fragments = [*" \n\t\r\x85  =-a1é", "  ", "'s", "'LL", "the", "aaa", "0000"]
    texts = [f"a{char}a 1{char}1 {char}{char} .{char}'s{char}" for char in characters]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    texts += [
        "",
        "a<|endoftext|> b",
        "漢字 \U0001f600",
        " " * 5000,
        generate_text(0, 50_000),
    ]
    assert [text for text in texts if encode(text) != ids_of(text)] == []


def test_encoder_supports_other_tokenizer_types():
    definition = read_tokenizer("word_bpe_49k.json")
    text = generate_text(0)
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert build_encoder(definition)(text) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(bin_loads):
        return sum(
            count**2 for load, count in Counter(bin_loads).items() if 0 < load < 12
        )

    bin_loads = []
    for length, bin_index, offset in zip(lengths, *pack_sum_of_squares(lengths, 12)):
        if all(load + length > 12 for load in bin_loads):
            bin_loads.append(0)
        candidates = {
            i: [*bin_loads[:i], load + length, *bin_loads[i + 1 :]]
            for i, load in enumerate(bin_loads)
            if load + length <= 12
        }
        bin_loads = candidates[bin_index]
        assert sum_of_squares(bin_loads) == min(
            map(sum_of_squares, candidates.values())
        )
        assert bin_loads[bin_index] == offset + length


def test_splits_only_documents_exceeding_capacity(spark, definition):
    docs = documents(spark, [" a" * count for count in (0, 7, 8, 15, 18)])
    pieces = pack_documents(docs, definition, capacity=8)
    assert rows(pieces.select("doc_id", "piece", "start", "length")) == [
        *[
            (0, 0, 0, 1),
            (1, 0, 0, 8),
            (2, 0, 0, 1),
            (2, 1, 1, 8),
            (3, 0, 0, 8),
            (3, 1, 8, 8),
        ],
        *[(4, 0, 0, 3), (4, 1, 3, 8), (4, 2, 11, 8)],
    ]
    assert assert_gapless(pieces.collect(), 8) == 7


def test_documents_round_trip_across_multiple_shards(spark, definition, ids_of):
    texts = [generate_text(i, i % 90) for i in range(300)]
    pieces = pack_documents(
        documents(spark, texts), definition, 128, shard_bytes=30_000
    ).cache()
    sequences = {row.sequence_id: row for row in assemble_sequences(pieces).collect()}
    restored = defaultdict(list)
    for piece in pieces.orderBy("doc_id", "piece").collect():
        sequence = sequences[piece.sequence_id]
        assert (piece.offset, piece.doc_id) in zip(sequence.offsets, sequence.doc_ids)
        assert piece.start == len(restored[piece.doc_id])
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        restored[piece.doc_id] += token_ids[piece.offset : piece.offset + piece.length]
    assert list(restored.values()) == [[*ids_of(text), 0] for text in texts]
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 2
    assert_gapless(pieces.unpersist().coalesce(1).collect(), 128)


def test_duplicate_rows_are_distributed_evenly_across_shards(spark, definition):
    docs = documents(spark, [(1, generate_text(1))] * 400)
    pieces = pack_documents(docs, definition, shard_bytes=50_000).collect()
    shard_counts = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert shard_counts.total() == 400 and max(shard_counts.values()) <= 120


def test_handles_edge_case_rows_and_empty_input(spark, definition, ids_of):
    pieces = pack_documents(
        make_edge_case_documents(spark, "ids", "offset"), definition
    ).collect()
    actual, expected = Counter(), Counter()
    for piece in pieces:
        actual[piece.doc_id] += piece.length
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected[doc_id] += len(ids_of(text)) + 1
    assert actual == expected
    assert_gapless(pieces, 2048)
    assert pack_documents(documents(spark, []), definition).count() == 0


def test_sample_corpus_packing_is_near_optimal(spark, data_dir, ids_of):
    docs = read_documents(spark, f"{data_dir}/sf0.01").collect()
    token_ids = {doc.doc_id: np.array([*ids_of(doc.text), 0], "<u4") for doc in docs}
    pieces = queries.packed_pieces(spark, f"{data_dir}/sf0.01").collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert assert_gapless(pieces, 2048) <= math.ceil(1.005 * total_tokens / 2048)
