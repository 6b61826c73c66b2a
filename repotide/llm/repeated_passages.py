"""Exact substring deduplication using a sparse suffix array sorted in buckets.

A *window* is a substring of `min_bytes` bytes. Its *core* is its minimizer: the fixed-length
substring with the smallest hash among those starting at its first `width` offsets. The core's
offset is the *anchor*. Identical windows therefore have the same core at the same offset, and
consecutive windows usually share an anchor. The text covered by the windows of one anchor is a
*segment*, and the bytes before the anchor are its *lead*.

1. Filter out anchors whose core occurs once in the corpus, since none of their windows can repeat.
2. Mark identical segments as repeats and deduplicate them, keeping one to match against other
   segments.
3. Split skewed buckets by lengthening any core that has too many distinct segments.
4. In each bucket, sort the suffixes at the anchors and, separately, the reversed leads. Two windows
   are equal if and only if they share a prefix of the required length in both arrays.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.llm.columns import (
    left_join_lookup,
    make_arrow_udf,
    row_key,
    text_or_empty,
)
from repotide.llm.prefix_hashes import RollingHasher
from repotide.llm.suffix_sort import sort_suffixes
from repotide.llm.tables import written_steps
from repotide.sources.scratch import Workspace, materialize

_WINDOWS_PER_CHUNK = 1 << 17
_SEGMENTS_PER_SORT = 2048
_NARROWING_FACTOR = 4
_ANCHOR_FIELDS = ("core", "start", "lead", "length", "run_length")


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, bucket_rows: int = 512
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once.

    Adds `removed`, the merged spans as zero-based `struct<start, end>` byte offsets; `kept_bytes`,
    the remaining bytes; and `kept_text`, those bytes decoded with U+FFFD for any split character.

    All occurrences are removed, including the first, whether they are in different documents or
    overlap within one. Matches never cross document boundaries and are computed on the original
    input. Duplicate rows also count as repeats. Nothing is removed from null or short texts, and
    long texts are scanned in overlapping chunks. `bucket_rows` limits how many segments with the
    same core are sorted together; it never affects the result.
    """
    if min_bytes < 1 or bucket_rows < 1:
        raise ValueError("min_bytes and bucket_rows must be positive")
    data = text_or_empty().cast("binary")
    texts = docs.select(row_key().alias("key"), data.alias("data"))
    with written_steps(docs.sparkSession, "repeats") as workspace:
        spans = _find_repeated_spans(
            workspace,
            texts.filter(F.length("data") >= min_bytes),
            min_bytes,
            bucket_rows,
        )
        # Collect a set so its size is bounded by the text length, however often the row repeats.
        spans_by_key = spans.groupBy("key").agg(
            F.collect_set(F.array("start", "end")).alias("removed")
        )
        spans_by_key = materialize(spans_by_key, "repeats")
    remove_spans_udf = make_arrow_udf(
        _remove_spans,
        "struct<runs: array<struct<start: long, end: long>>, rest: binary>",
    )
    return (
        left_join_lookup(docs, row_key(), spans_by_key)
        .withColumn("removed", remove_spans_udf(data, "removed"))
        .withColumns(
            {"kept_bytes": F.col("removed.rest"), "removed": F.col("removed.runs")}
        )
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
    )


def _find_repeated_spans(
    workspace: Workspace, texts: DataFrame, window: int, bucket_rows: int
) -> DataFrame:
    """Return possibly overlapping spans (`key`, `start`, `end`) covering exactly the repeated windows."""
    width = 1 << max(0, (2 * window // 3).bit_length() - 1)
    anchors = workspace.save(_extract_anchors(texts, window, width))
    spans = [
        anchors.filter("run_length > length").select(
            *_span_columns(F.col("run_length"))
        )
    ]
    segments = workspace.save(_find_shared_segments(texts, anchors))
    buckets, rows_to_sort = [], 0
    while True:
        distinct, n_rows = workspace.save_measured(
            _deduplicate_segments(segments, window, width), F.count("*")
        )
        spans.append(
            workspace.save(
                _find_duplicate_segment_spans(segments, distinct), replacing=segments
            )
        )
        skewed_cores, n_skewed = workspace.save_measured(
            distinct.groupBy("core").count().filter(F.col("count") > bucket_rows),
            F.count("*"),
        )
        rows_to_sort += n_rows
        if not n_skewed or width == 1:
            buckets.append(distinct)
            break
        buckets.append(distinct.join(skewed_cores, "core", "anti"))
        width = math.ceil(width / _NARROWING_FACTOR)
        segments = workspace.save(
            _narrow_segments(distinct.join(skewed_cores, "core", "semi"), window, width)
        )
    to_sort = functools.reduce(DataFrame.unionByName, buckets)
    spans.append(
        _match_by_suffix_sort(to_sort, window, 1 + rows_to_sort // _SEGMENTS_PER_SORT)
    )
    return functools.reduce(DataFrame.unionByName, spans)


def _span_columns(length: Column) -> list[Column | str]:
    return ["key", "start", (F.col("start") + length).alias("end")]


def _keyed_schema(df: DataFrame, *long_columns: str) -> str:
    return ", ".join(
        [f"key {dict(df.dtypes)['key']}", *(f"{name} long" for name in long_columns)]
    )


def _extract_anchors(texts: DataFrame, window: int, width: int) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHasher()
        for batch in batches:
            row_indices, anchors = [], []
            for row_index, value in enumerate(batch["data"]):
                data = value.as_py()
                for offset in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
                    chunk = data[offset : offset + _WINDOWS_PER_CHUNK + window - 1]
                    anchors.append(
                        _find_chunk_anchors(chunk, offset, window, width, hasher)
                    )
                    row_indices.append(row_index)
            if anchors:
                keys = batch["key"].take(
                    np.repeat(row_indices, [part.shape[1] for part in anchors])
                )
                yield pa.record_batch(
                    [keys, *np.hstack(anchors)], ["key", *_ANCHOR_FIELDS]
                )

    return texts.mapInArrow(process_batches, _keyed_schema(texts, *_ANCHOR_FIELDS))


def _find_chunk_anchors(
    data: bytes, offset: int, window: int, width: int, hasher: RollingHasher
) -> np.ndarray:
    """Return the segments of `data` as an array with one row per field in `_ANCHOR_FIELDS`.

    Periodic text produces runs of identical segments. Only the first segment of each run is
    returned, with a `run_length` covering the whole run.
    """
    core_length = window - width + 1
    positions = np.arange(len(data) - core_length + 1)
    core_hashes = hasher.prefixes(np.frombuffer(data, np.uint8)).spans(
        positions, core_length
    )
    minimizers = (core_hashes >> 31) << 31 | positions
    for level in range(width.bit_length() - 1):
        minimizers = np.minimum(minimizers[: -(1 << level)], minimizers[1 << level :])

    bounds = np.concatenate(
        [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [len(minimizers)]]
    )
    starts = bounds[:-1]
    ends = bounds[1:] + window - 1
    anchors = minimizers[starts] & (1 << 31) - 1
    core_hashes = core_hashes[anchors]
    is_run_start = np.ones(len(starts) + 1, bool)
    for i in (np.flatnonzero(core_hashes[1:] == core_hashes[:-1]) + 1).tolist():
        is_run_start[i] = data[starts[i] : ends[i]] != data[starts[i - 1] : ends[i - 1]]
    is_first = is_run_start[:-1]
    is_last = is_run_start[1:]
    fields = np.array([core_hashes, starts + offset, anchors - starts, ends - starts])[
        :, is_first
    ]
    return np.vstack([fields, ends[is_last] - starts[is_first]])


def _find_shared_segments(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the segments (`key`, `start`, `lead`, `data`) whose core occurs more than once."""
    shared_cores = anchors.groupBy("core").count().filter("count > 1")
    locations = (
        anchors.join(shared_cores.hint("rebalance"), "core", "semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "lead", "length")).alias("places"))
    )

    def with_bytes(location: Column) -> Column:
        return location.withField(
            "data", F.substring("data", location["start"] + 1, location["length"])
        )

    segment_cols = F.inline(F.transform("places", with_bytes))
    return (
        texts.join(locations.hint("rebalance"), "key")
        .select("key", segment_cols)
        .drop("length")
    )


def _deduplicate_segments(segments: DataFrame, window: int, width: int) -> DataFrame:
    """Deduplicate segments, adding their occurrence count (`copies`) and a hash of the core."""
    core_hash = F.xxhash64(
        F.substring("data", F.col("lead") + 1, F.lit(window - width + 1))
    )
    return (
        segments.groupBy("data", "lead")
        .agg(
            F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("place")
        )
        .select("place.*", "lead", "data", "copies", core_hash.alias("core"))
    )


def _find_duplicate_segment_spans(
    segments: DataFrame, distinct: DataFrame
) -> DataFrame:
    digest = F.unhex(F.sha2("data", 256)).alias("digest")
    return (
        segments.select(*_span_columns(F.length("data")), digest)
        .join(distinct.filter("copies > 1").select(digest), "digest", "semi")
        .drop("digest")
    )


def _narrow_segments(segments: DataFrame, window: int, width: int) -> DataFrame:
    """Move each window's anchor back, in steps of `width`, into the window's first `width` bytes.

    Identical windows still have the same anchor, but all windows of one anchor share a longer core.
    """
    max_lead = F.col("lead")
    min_lead = F.col("lead") - (F.length("data") - window)
    steps = F.sequence(F.floor(min_lead / width), F.floor(max_lead / width))
    shift = F.col("steps") * width
    upper = F.least(shift + width - 1, max_lead)
    lower = F.greatest(shift, min_lead)
    return segments.withColumn("steps", F.explode(steps)).select(
        "key",
        (F.col("start") + max_lead - upper).alias("start"),
        (upper - shift).alias("lead"),
        F.substring("data", max_lead - upper + 1, window + upper - lower).alias("data"),
    )


def _match_by_suffix_sort(
    segments: DataFrame, window: int, n_buckets: int
) -> DataFrame:
    hasher = RollingHasher()

    def match_bucket(bucket: pa.Table) -> pa.Table:
        leads = bucket["lead"].to_numpy()
        min_leads, max_leads = _find_repeat_offsets(
            bucket["data"].to_pylist(), leads, window, hasher
        )
        anchors = bucket["start"].to_numpy() + leads
        spans = {
            "key": bucket["key"],
            "start": anchors - max_leads,
            "end": anchors - min_leads + window,
        }
        return pa.table(spans).filter(max_leads >= 0)

    return (
        segments.select(
            "key",
            "start",
            "lead",
            "data",
            F.pmod("core", F.lit(n_buckets)).alias("sort"),
        )
        .groupBy("sort")
        .applyInArrow(match_bucket, _keyed_schema(segments, "start", "end"))
    )


def _find_repeat_offsets(
    segments: list[bytes], leads: np.ndarray, window: int, hasher: RollingHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's minimum and maximum distance from a repeated window's start to the anchor.

    Both are -1 if the segment has no repeated window.
    """
    data = b"".join(segments)
    bounds = np.cumsum([0, *map(len, segments)])
    starts, ends = bounds[:-1], bounds[1:]
    anchors = starts + leads
    forward = sort_suffixes(data, anchors, ends, [hasher])
    backward = sort_suffixes(
        data[::-1], len(data) - anchors, len(data) - starts, [hasher]
    )

    min_leads, max_leads = np.full((2, len(segments)), -1)
    for lead in range(leads.max() + 1):
        window_ids = backward.classes(lead) << 32 | forward.classes(window - lead)
        _, inverse, counts = np.unique(
            window_ids, return_inverse=True, return_counts=True
        )
        is_repeated = counts[inverse] > 1
        min_leads[is_repeated & (max_leads < 0)] = lead
        max_leads[is_repeated] = lead
    return min_leads, max_leads


def _remove_spans(data: bytes, spans: list[list[int]] | None) -> dict:
    """Merge overlapping and adjacent spans into `runs`, and join the remaining bytes into `rest`."""
    merged, kept_chunks, cursor = [], [], 0
    for start, end in sorted(spans or ()):
        if start > cursor or not merged:
            kept_chunks.append(data[cursor:start])
            merged.append({"start": start})
        cursor = merged[-1]["end"] = max(cursor, end)
    return {"runs": merged, "rest": b"".join([*kept_chunks, data[cursor:]])}
