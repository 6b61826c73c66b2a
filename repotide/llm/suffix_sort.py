"""Sparse suffix array construction for byte strings, using logarithmic-time comparisons."""

import itertools
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from repotide.llm.prefix_hashes import RollingHasher


class SuffixArray(NamedTuple):
    """Sorted suffix indices (`order`) and their longest common prefix (LCP) array (`shares`).

    Each LCP value is the number of leading bytes shared with the previous suffix in sorted order.
    """

    order: np.ndarray
    shares: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return a class ID per suffix, equal if and only if the first `length` bytes match."""
        class_ids = np.empty_like(self.order)
        class_ids[self.order] = np.cumsum(self.shares < length)
        return class_ids


def sort_suffixes(
    data: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    hashers: Iterable[RollingHasher] = (),
) -> SuffixArray:
    """Sort the suffixes `data[start:end]` by mergesort.

    Each comparison finds the LCP of two suffixes by binary search over prefix hashes, then compares
    the next byte. The result is validated against the raw bytes. If a hash collision made it
    invalid, the sort is retried with the remaining `hashers`, then with newly generated ones.
    """
    for hasher in itertools.chain(hashers, map(RollingHasher, itertools.count(1))):
        suffix_array = _sort_by_hashes(data, starts, ends, hasher)
        if _is_valid_suffix_array(suffix_array, data, starts, ends):
            return suffix_array


def _sort_by_hashes(
    data: bytes, starts: np.ndarray, ends: np.ndarray, hasher: RollingHasher
) -> SuffixArray:
    symbols = np.frombuffer(data + b"\0", np.uint8)
    hashes = hasher.prefixes(symbols)
    lengths = ends - starts

    def compute_lcp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lcp = np.minimum(lengths[left], lengths[right])
        return hashes.common_extensions(starts[left], hashes, starts[right], max_lcp)

    def byte_at(suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values = symbols[starts[suffixes] + offsets].astype(np.int16)
        return np.where(offsets < lengths[suffixes], values, -1)

    def precedes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = compute_lcp(left, right)
        return byte_at(left, lcp) < byte_at(right, lcp)

    order = _mergesort(len(starts), precedes)
    lcp_array = np.zeros_like(order)
    lcp_array[1:] = compute_lcp(order[:-1], order[1:])
    return SuffixArray(order, lcp_array)


def _mergesort(
    count: int, precedes: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return sorted indices using a vectorized bottom-up mergesort.

    Each pass merges all pairs of runs at once, using binary search to rank each item of a left run
    within the right run.
    """
    positions = order = np.arange(count)
    run_length = 1
    while run_length < count:
        is_left = positions // run_length % 2 == 0
        left = positions[is_left]
        right_start = np.minimum((left // run_length + 1) * run_length, count)
        low = right_start.copy()
        high = np.minimum(right_start + run_length, count)
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) >> 1
            is_less = precedes(order[middle], order[left[active]])
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        # Only a hash collision can make ranks decrease. The running maximum ensures that the
        # result is still a permutation.
        from_left = np.zeros(count, bool)
        from_left[left + np.maximum.accumulate(low) - right_start] = True
        merged = np.empty_like(order)
        merged[from_left], merged[~from_left] = order[is_left], order[~is_left]
        order, run_length = merged, 2 * run_length
    return order


def _is_valid_suffix_array(
    array: SuffixArray, data: bytes, starts: np.ndarray, ends: np.ndarray
) -> bool:
    bounds = zip(starts[array.order].tolist(), ends[array.order].tolist())
    adjacent_pairs = itertools.pairwise(data[start:end] for start, end in bounds)
    # Hash collisions can only overestimate an LCP, so checking that the prefixes match is enough.
    return all(
        previous <= current and previous[:lcp] == current[:lcp]
        for (previous, current), lcp in zip(adjacent_pairs, array.shares[1:].tolist())
    )
