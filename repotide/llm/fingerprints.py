"""Document fingerprints and span comparisons based on polynomial prefix hashes.

All public functions return row-wise column expressions: they need no shuffle, are deterministic and
leave other columns unchanged. Null text is treated as empty. Positions are 0-based code point
offsets. Hashing uses about 40 bytes of memory per code point. The hashes have 62 bits and are not
collision-resistant against adversarial input.
"""

from bisect import bisect_left

import numpy as np
from pyspark.sql import Column

from repotide.llm.columns import make_arrow_udf
from repotide.llm.prefix_hashes import RollingHasher, PrefixHashes, find_longest_matches

# Prefix and suffix lengths (1, 2, 3, 4, 6, 8, 12, ...) whose hashes are stored in a fingerprint.
_AFFIX_LENGTHS = np.array(
    sorted(factor << power for factor in (1, 3) for power in range(32))
)
_AFFIX_HASH_DIGITS = 8


def fingerprint(text: Column) -> Column:
    """Compute a `length:hash:prefixes:suffixes` string whose size is logarithmic in the text length.

    `hash` covers the whole text. The last two parts hold short hashes of increasingly long prefixes
    and suffixes, which let `fingerprint_similarity` compare two texts without reading them.
    """
    hasher = RollingHasher()

    def compute_fingerprint(value: str | None) -> str:
        length = len(value or "")
        hashes = _build_prefix_hashes(hasher, value)
        affix_lengths = _AFFIX_LENGTHS[_AFFIX_LENGTHS <= length]
        prefix_hashes = hashes.spans(
            np.zeros(len(affix_lengths) + 1, int), np.append(affix_lengths, length)
        )
        suffix_hashes = hashes.spans(length - affix_lengths, affix_lengths)
        hex_parts = (
            part.astype(">u4").tobytes().hex()
            for part in (prefix_hashes[:-1], suffix_hashes)
        )
        return ":".join([str(length), f"{prefix_hashes[-1]:016x}", *hex_parts])

    return make_arrow_udf(compute_fingerprint, "string")(text)


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate from two fingerprints the fraction of the longer text in a common prefix or suffix.

    The result is 1 only for equal texts, including empty ones, and null if a fingerprint is null.
    Each affix is rounded down to a stored length, which is at least two thirds of its true length.
    If the texts are available, use `common_affixes` for the exact fraction.
    """
    return make_arrow_udf(_fingerprint_similarity, "double")(first, second)


def _fingerprint_similarity(first: str | None, second: str | None) -> float | None:
    if first is None or second is None:
        return None
    if first == second:
        return 1.0
    (length, _, *affix_hashes), (other_length, _, *other_affix_hashes) = first.split(
        ":"
    ), second.split(":")
    min_length, max_length = sorted((int(length), int(other_length)))
    shared_length = sum(map(_matching_affix_length, affix_hashes, other_affix_hashes))
    return min(shared_length, min_length, max_length - 1) / max_length


def _matching_affix_length(ladder: str, other: str) -> int:
    def hashes_differ(index: int) -> bool:
        digits = slice(index * _AFFIX_HASH_DIGITS, (index + 1) * _AFFIX_HASH_DIGITS)
        return ladder[digits] != other[digits]

    num_matches = bisect_left(
        range(min(len(ladder), len(other)) // _AFFIX_HASH_DIGITS),
        True,
        key=hashes_differ,
    )
    return int(_AFFIX_LENGTHS[num_matches - 1]) if num_matches else 0


def common_affixes(text: Column, other: Column) -> Column:
    """Return a struct of two texts' exact common `prefix` and `suffix` lengths, and their `share`.

    `share` is the fraction of the longer text covered by the two affixes, with no code point of
    either text counted twice. It is 1 only for equal texts, including empty ones.
    """
    hasher = RollingHasher()

    def compare(value: str | None, other_value: str | None) -> tuple[int, int, float]:
        sizes = len(value or ""), len(other_value or "")
        prefix, suffix = _common_affix_lengths(
            _build_prefix_hashes(hasher, value),
            _build_prefix_hashes(hasher, other_value),
            *sizes,
        )
        return (
            prefix,
            suffix,
            min(prefix + suffix, *sizes) / max(sizes) if any(sizes) else 1.0,
        )

    return make_arrow_udf(compare, "struct<prefix: long, suffix: long, share: double>")(
        text, other
    )


def _common_affix_lengths(
    hashes: PrefixHashes, other: PrefixHashes, size: int, other_size: int
) -> list[int]:
    """Find the common prefix and suffix lengths by binary search between adjacent `_AFFIX_LENGTHS`."""
    is_suffix = np.array([[0], [1]])

    def affixes_match(lengths: np.ndarray) -> np.ndarray:
        offsets = is_suffix * (size - lengths)
        other_offsets = is_suffix * (other_size - lengths)
        return hashes.spans(offsets, lengths) == other.spans(other_offsets, lengths)

    min_size = min(size, other_size)
    affix_lengths = _AFFIX_LENGTHS[_AFFIX_LENGTHS <= min_size]
    num_matches = affixes_match(affix_lengths).sum(axis=1, keepdims=True)
    bounds = np.concatenate([[0], affix_lengths, [min_size + 1]])
    lower = bounds[num_matches]
    extensions = find_longest_matches(
        bounds[num_matches + 1] - lower - 1, lambda delta: affixes_match(lower + delta)
    )
    return (lower + extensions).ravel().tolist()


def span_hashes(text: Column, spans: Column) -> Column:
    """Hash each `struct<start, length>` in the array `spans`, using one pass over the text.

    Equal substrings have equal hashes regardless of position or document, so the hashes can be
    compared and used as grouping or join keys. Null or out-of-bounds spans yield null.
    """
    hasher = RollingHasher()

    def hash_spans(value: str | None, span_structs: list | None) -> list[int | None]:
        starts, lengths = _struct_pairs_to_numpy(span_structs)
        in_bounds = (
            (starts >= 0) & (lengths >= 0) & (starts + lengths <= len(value or ""))
        )
        hashes = _build_prefix_hashes(hasher, value).spans(
            starts * in_bounds, lengths * in_bounds
        )
        return np.where(in_bounds, hashes, None).tolist()

    return make_arrow_udf(hash_spans, "array<long>")(text, spans)


def common_extensions(text: Column, other: Column, starts: Column) -> Column:
    """Return two texts' longest common extension at each `struct<start, other_start>` in `starts`.

    Each query takes a logarithmic number of span comparisons. The result is a length in code points,
    or 0 if either start is null or out of bounds.
    """
    hasher = RollingHasher()

    def compute_extensions(
        value: str | None, other_value: str | None, start_pairs: list | None
    ) -> np.ndarray:
        offsets, other_offsets = _struct_pairs_to_numpy(start_pairs)
        max_lengths = np.minimum(
            len(value or "") - offsets, len(other_value or "") - other_offsets
        )
        in_bounds = (offsets >= 0) & (other_offsets >= 0) & (max_lengths > 0)
        return _build_prefix_hashes(hasher, value).common_extensions(
            offsets * in_bounds,
            _build_prefix_hashes(hasher, other_value),
            other_offsets * in_bounds,
            max_lengths * in_bounds,
        )

    return make_arrow_udf(compute_extensions, "array<long>")(text, other, starts)


def _build_prefix_hashes(hasher: RollingHasher, text: str | None) -> PrefixHashes:
    return hasher.prefixes(np.frombuffer((text or "").encode("utf-32-le"), np.uint32))


def _struct_pairs_to_numpy(structs: list | None) -> np.ndarray:
    """Convert two-field structs to an array of shape (2, n), replacing nulls with -1."""
    pairs = (
        tuple(struct.values()) if struct else (None, None) for struct in structs or ()
    )
    numbers = [-1 if number is None else number for pair in pairs for number in pair]
    return np.array(numbers, np.int64).reshape(-1, 2).T
