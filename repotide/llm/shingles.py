"""Hashed word shingles and exact Jaccard similarity over a bounded number of shingle sets."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

_COLUMNS_PER_PRODUCT = 4096


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer on 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def shingle_set(data: bytes, size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the `size`-word shingles in UTF-8 text.

    Only A-Z are lowercased. Text with fewer than `size` words yields one shingle, or none if it
    has no words.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, data.lower().split()), np.uint64)
    num_shingles = max(1, len(word_hashes) - size + 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(size, len(word_hashes))):
        shingles = splitmix64(shingles) + word_hashes[offset : offset + num_shingles]
    sorted_hashes = np.sort(shingles)
    return np.append(
        sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]
    )


def cluster_similar_sets(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets share an edge if their Jaccard similarity is at least `threshold`.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    intersection = _intersection_sizes(sets, sizes)
    union = sizes[:, None] + sizes - intersection
    adjacency = intersection * threshold.denominator >= union * threshold.numerator
    cluster_ids = np.full(len(sets), -1)
    for root in range(len(sets)):
        frontier = [root] if cluster_ids[root] < 0 else []
        while len(frontier):
            cluster_ids[frontier] = root
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (cluster_ids < 0)
            )
    return cluster_ids


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as the incidence matrix times its transpose.

    Only shingles that occur in more than one set are counted.
    """
    _, shingle_ids, set_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersection = np.zeros((len(sets), len(sets)), np.int64)
    width = is_shared.sum()
    for start in range(0, width, _COLUMNS_PER_PRODUCT):
        incidence = np.zeros(
            (len(sets), min(width - start, _COLUMNS_PER_PRODUCT)), np.float32
        )
        in_block = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection
