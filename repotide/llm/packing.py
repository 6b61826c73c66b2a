"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.llm.columns import text_or_empty
from repotide.llm.tokens import build_encoder

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"

# Per-row memory overhead excluding text, so that shards of tiny documents are also bounded.
_ROW_BYTES = 128
_PIECES_PER_BATCH = 1024


class Piece(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    separator_id: int = 0,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most `capacity` tokens.

    `tokenizer` is a definition from `tokens.read_tokenizer`. Each document is encoded as its token
    ids followed by `separator_id`. A document is split only if it exceeds `capacity`, and every
    piece but the first is then full length. The result has one row per piece and only the columns in
    `PIECES_SCHEMA`: `start` is the token offset within the document, `ids` holds little-endian 32-bit
    integers, and `offset` is the position within the sequence, where pieces are contiguous from 0.

    Documents are repartitioned evenly into shards of about `shard_bytes` of text that are packed
    independently, so id or source skew cannot overload a task. Duplicate rows are packed once per
    occurrence. Null or empty text produces only the separator. Pieces of equal length are ordered
    by token ids, so a retried task produces the same sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 1
    )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_encoder(broadcast_tokenizer.value)
        shard_id, pieces = 0, []
        for batch in batches:
            for doc_id, text, partition_id in zip(*batch.columns):
                token_ids = np.array([*encode(text.as_py()), separator_id], "<u4")
                pieces += _split_document(doc_id.as_py(), token_ids, capacity)
                shard_id = partition_id.as_py()
        pieces.sort(
            key=lambda piece: (-piece.length, piece.ids, str(piece.doc_id), piece.start)
        )
        bins, offsets = pack_sum_of_squares(
            [piece.length for piece in pieces], capacity
        )
        for start in range(0, len(pieces), _PIECES_PER_BATCH):
            batch_slice = slice(start, start + _PIECES_PER_BATCH)
            yield _to_record_batch(
                pieces[batch_slice],
                bins[batch_slice] + (shard_id << 32),
                offsets[batch_slice],
            )

    return (
        texts.repartition(math.ceil(total_bytes / shard_bytes))
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(pack_shard, PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence with `length`, `ids`, `offsets` and `doc_ids`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and its offset within that bin.

    A bin's gap is its remaining capacity. Among the open bins with enough room, each item goes to
    the one that minimizes the sum of squared bin counts per gap size. This keeps a variety of gap
    sizes available for later items to fill exactly. Ties are broken by best fit. A new bin is opened
    only when no open bin has room, since a finite input may never fill a bin opened speculatively.
    """
    gap_counts = np.zeros(capacity, np.int64)
    open_bins: list[list[int]] = [[] for _ in gap_counts]
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    num_bins = 0
    for i, length in enumerate(lengths):
        gaps = np.flatnonzero(gap_counts[length:]) + length
        if gaps.size:
            cost_increase = np.where(
                gaps > length, 2 * gap_counts[gaps - length] + 1, 0
            )
            cost_decrease = 2 * gap_counts[gaps] - 1
            gap = gaps[np.argmin(cost_increase - cost_decrease)]
            bin_id = open_bins[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        remaining = gap - length
        if remaining:
            open_bins[remaining].append(bin_id)
            gap_counts[remaining] += 1
        bins[i], offsets[i] = bin_id, capacity - gap
    return bins, offsets


def _split_document(
    doc_id: int | None, token_ids: np.ndarray, capacity: int
) -> Iterator[Piece]:
    end_offsets = range(
        (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
    )
    for piece_index, end in enumerate(end_offsets):
        start = max(0, end - capacity)
        yield Piece(
            doc_id, piece_index, start, end - start, token_ids[start:end].tobytes()
        )


def _to_record_batch(
    pieces: list[Piece], sequence_ids: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    columns = [*map(pa.array, zip(*pieces), types), sequence_ids, offsets]
    return pa.record_batch(columns, [*Piece._fields, "sequence_id", "offset"])
