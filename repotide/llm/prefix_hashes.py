"""Polynomial prefix hashes of a sequence, for computing the hash of any span."""

import random
from collections.abc import Callable

import numpy as np

# The product of two residues fits in 64 bits. Together the two primes give 62-bit hashes.
PRIMES = (2_147_483_647, 2_147_483_629)
_CHUNK_SIZE = 1 << 16


class RollingHasher:
    """Rolling hasher with seeded bases and power tables that grow to fit the longest input."""

    def __init__(self, seed: int = 0, primes: tuple[int, int] = PRIMES):
        rng = random.Random(seed)
        self.primes = primes
        self._bases = [2 + int(rng.random() * (prime - 2)) for prime in primes]
        self.powers = self.inverse_powers = np.ones((2, 1), np.uint32)

    def reduce(self, values: np.ndarray) -> np.ndarray:
        """Reduce each of the two rows modulo its prime, in place."""
        for row, prime in zip(values, self.primes):
            row -= row // prime * prime
        return values

    def prefixes(self, symbols: np.ndarray) -> "PrefixHashes":
        """Compute the prefix hashes of a sequence of bytes or code points."""
        while self.powers.shape[1] <= len(symbols):
            self.powers = self._doubled(self.powers, 1)
            self.inverse_powers = self._doubled(self.inverse_powers, -1)
        sums = np.zeros((2, len(symbols) + 1), np.uint32)
        for start in range(0, len(symbols), _CHUNK_SIZE):
            # Offset symbols by 1 so that "a" and "a\0" hash differently.
            chunk = symbols[start : start + _CHUNK_SIZE].astype(np.int64) + 1
            end = start + len(chunk)
            terms = self.reduce(chunk * self.powers[:, start:end])
            terms[:, 0] += sums[:, start]
            sums[:, start + 1 : end + 1] = self.reduce(terms.cumsum(axis=1))
        return PrefixHashes(self, sums)

    def _doubled(self, table: np.ndarray, sign: int) -> np.ndarray:
        exponent = sign * table.shape[1]
        factors = [
            [pow(base, exponent, prime)]
            for base, prime in zip(self._bases, self.primes)
        ]
        return np.hstack(
            [table, self.reduce(table * np.array(factors)).astype(np.uint32)]
        )


class PrefixHashes:
    """Modular prefix sums of one sequence, used to hash its spans."""

    def __init__(self, hasher: RollingHasher, sums: np.ndarray):
        self._hasher = hasher
        self._sums = sums

    def spans(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash each span in constant time. The hash depends only on the span's symbols."""
        span_sums = self._sums.take(starts + lengths, axis=1).astype(np.int64)
        span_sums -= self._sums.take(starts, axis=1)
        span_sums *= self._hasher.inverse_powers.take(starts, axis=1)
        high, low = self._hasher.reduce(span_sums)
        return high << 31 | low

    def common_extensions(
        self,
        starts: np.ndarray,
        other: "PrefixHashes",
        other_starts: np.ndarray,
        max_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common extension at each pair of starts, capped at `max_lengths`."""
        return find_longest_matches(
            max_lengths,
            lambda lengths: self.spans(starts, lengths)
            == other.spans(other_starts, lengths),
        )


def find_longest_matches(
    max_lengths: np.ndarray, is_match: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Find the longest lengths up to `max_lengths` that match, using vectorized binary search."""
    low = np.zeros_like(max_lengths)
    high = max_lengths
    while (low < high).any():
        middle = (low + high + 1) >> 1
        matched = is_match(middle)
        low = np.where(matched, middle, low)
        high = np.where(matched, high, middle - 1)
    return low
