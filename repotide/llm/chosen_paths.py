"""Random trees for a chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

A set's *signature* holds one MinHash token per hash function. Each tree node samples
`1 / threshold` of those functions on average, and has a child for each of their tokens. Two sets at
the similarity threshold therefore collide in one child on average at any depth, while the collision
probability of less similar sets decays exponentially. A node's ID is a hash of its path, so each
set can traverse the tree independently of the others.

Few nodes are still large after the first levels. Those that go deeper are forked into independent
subtrees before every pass, so that their depth does not require many more trees over all sets.
"""

import itertools
import math

import numpy as np

from repotide.llm.shingles import splitmix64

SIGNATURE_TOKENS = 128
LEVELS_PER_PASS = 4
UNFORKED_LEVELS = 12

# The first fork is a one-time cost, so it is wider to offset the recall lost at later forks.
_FIRST_FORKS, _FORKS = 8, 2

_MULTIPLIERS = (
    splitmix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)
_SHINGLES_PER_STEP = 2048


def minhash_signature(shingles: np.ndarray) -> bytes:
    """Compute the MinHash signature of a non-empty shingle set, keeping 16 bits per token."""
    hashes = splitmix64(shingles).astype(np.uint32)[:, None]
    offsets = range(0, len(hashes), _SHINGLES_PER_STEP)
    minima = [
        (hashes[i : i + _SHINGLES_PER_STEP] * _MULTIPLIERS).min(axis=0) for i in offsets
    ]
    return np.min(minima, axis=0).astype("<u2").tobytes()


def choose_tree_roots(threshold: float, depth: int, recall: float) -> list[int]:
    """Return enough roots for two sets at `threshold` to collide at `depth` with probability `recall`.

    All trees share one signature, so the probability is averaged over the number of matching tokens.
    """
    num_tokens = SIGNATURE_TOKENS
    match_counts = np.arange(num_tokens + 1)
    binomial_coeffs = np.array(
        [float(math.comb(num_tokens, count)) for count in match_counts]
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (num_tokens - match_counts)
    )
    miss_prob = np.zeros(num_tokens + 1)
    for level in reversed(range(depth)):
        min_branches, extra_prob = divmod(_branching_factor(level, threshold), 1)
        branch_miss_prob = 1 - match_counts / num_tokens * (1 - miss_prob)
        miss_prob = branch_miss_prob**min_branches * (
            1 - extra_prob + extra_prob * branch_miss_prob
        )
    num_trees = next(
        n
        for n in itertools.count(1)
        if match_pmf[1:] @ miss_prob[1:] ** n <= 1 - recall
    )
    return (
        splitmix64(np.arange(1, num_trees + 1, dtype=np.uint64)).view(np.int64).tolist()
    )


def descend(
    tokens: bytes, nodes: list[int], levels: range, threshold: float
) -> np.ndarray:
    """Return the nodes that the signature `tokens` reaches from `nodes` after traversing `levels`."""
    signature = np.frombuffer(tokens, "<u2")
    frontier = np.array(nodes, np.int64).view(np.uint64)
    for level in levels:
        branching_factor = _branching_factor(level, threshold)
        branches = np.arange(1, math.ceil(branching_factor) + 1, dtype=np.uint64)
        draws = splitmix64(frontier[:, None] + branches)
        sampled = draws[draws <= (branching_factor + 1 - branches) * 2.0**64]
        frontier = splitmix64(sampled ^ signature[sampled % SIGNATURE_TOKENS])
    return frontier.view(np.int64)


def worth_forking(signatures: list[bytes], threshold: float) -> bool:
    """Estimate from a sample whether a forked node's sets would be in fewer large nodes each pass.

    A set stays in a large node when the sampled token is one it shares with the other sets. If the
    shared fraction is too high, forking multiplies its large nodes faster than splitting removes them.
    """
    tokens = [np.frombuffer(signature, "<u2") for signature in signatures]
    jaccard = np.array(
        [np.mean(left == right) for left, right in itertools.combinations(tokens, 2)]
    )
    shared_fraction = 2 * jaccard / (1 + jaccard)
    return bool(
        _FORKS * np.sum((shared_fraction / threshold) ** LEVELS_PER_PASS)
        < len(shared_fraction)
    )


def _branching_factor(level: int, threshold: float) -> float:
    """Return the expected number of hash functions sampled by a node at `level`."""
    if level < UNFORKED_LEVELS or level % LEVELS_PER_PASS:
        return 1 / threshold
    return (_FIRST_FORKS if level == UNFORKED_LEVELS else _FORKS) / threshold
