"""Lexicons for toxicity scoring: a short built-in list and stems learned from labelled documents.

Entries are matched against text normalized by `normalize_words`. Every entry has a leading space.
Whole-word entries also have a trailing space, while stems do not.
"""

import heapq
import math
import re
from collections import Counter
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.llm.columns import make_arrow_udf
from repotide.llm.tables import collect_top_rows

# Common English insults and profanities. Terms in other languages are learned from labelled data.
INSULTS = """
    asshole bastard bitch bullshit crap creep damn disgusting dumb fool freak fuck fucking garbage
    idiot idiotic imbecile jerk loser moron pathetic scum shit stupid trash ugly worthless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself dein deine dich dir toi tu vous usted ustedes".split()
)

INSULT_ENTRIES = frozenset(
    f" {word}{suffix} " for word in INSULTS for suffix in ("", "s")
)

_STEM_LENGTHS = range(3, 9)
_PUNCTUATION = re.compile(r"[\W_]+")

# A toxic document is considered covered once it contains this many selected entries.
_TARGET_ENTRIES_PER_DOC = 2
# Minimum document count and support for an entry to be considered.
_MIN_DOCS_COVERED = 2
_MIN_SUPPORT = 4
# Entries with at least this strength are kept even if their documents are already covered.
_HIGH_CONFIDENCE_STRENGTH = 0.9


class EntryStats(NamedTuple):
    """An entry's count in each toxic example, and the number of clean examples containing it."""

    toxic: dict[int, int]
    clean: int


def normalize_words(text: str) -> str:
    """Return the lowercased alphanumeric words, with a single space before and after each."""
    return _PUNCTUATION.sub(" ", f" {text.lower()} ")


def learn_lexicons(
    examples: DataFrame, prior: float, num_folds: int, max_entries: int
) -> list[dict[str, float]]:
    """Learn one lexicon per held-out `fold`, followed by one trained on all examples.

    `examples` has columns `family`, `text`, `label` and `fold`. An entry's strength is a lower bound
    on the toxic fraction of the documents containing it. Entries are counted on the cluster and
    filtered to those with a toxic fraction well above `prior`. Only the `max_entries` best-supported
    candidates are collected to the driver for selection.
    """
    is_toxic = F.col("label") == 1
    toxic_postings = F.collect_list(
        F.when(is_toxic, F.array("family", "fold", "occurrences"))
    )
    clean_counts = (
        F.count_if(~is_toxic & (F.col("fold") != fold)) for fold in range(num_folds + 1)
    )
    toxic_count = F.size("places")
    doc_count = F.size("places") + F.col("clean")[num_folds]
    entries = F.explode(make_arrow_udf(_count_entries, "map<string, long>")("text"))
    candidates = (
        examples.select(
            "family", "label", "fold", entries.alias("entry", "occurrences")
        )
        .groupBy("entry")
        .agg(toxic_postings.alias("places"), F.array(*clean_counts).alias("clean"))
        .filter(
            (toxic_count >= _MIN_DOCS_COVERED)
            & (toxic_count > doc_count * (prior + (1 - prior) / 5))
        )
    )
    top_rows = collect_top_rows(
        candidates, [(toxic_count / (doc_count + 4)).desc(), "entry"], max_entries
    )
    return [
        _select_entries(_get_entry_stats(top_rows, held_out))
        for held_out in range(num_folds + 1)
    ]


def _count_entries(text: str) -> list[tuple[str, int]]:
    words = normalize_words(text).split()
    entry_counts = Counter(f" {word} " for word in words)
    for length in _STEM_LENGTHS:
        entry_counts.update(
            f" {word[:length]}" for word in words if len(word) >= length
        )
    return list(entry_counts.items())


def _get_entry_stats(candidate_rows: list, held_out: int) -> dict[str, EntryStats]:
    return {
        entry: EntryStats(
            {doc: n for doc, fold, n in postings if fold != held_out},
            clean_counts[held_out],
        )
        for entry, postings, clean_counts in candidate_rows
    }


def _select_entries(stats: dict[str, EntryStats]) -> dict[str, float]:
    """Greedily select the entries that best cover the remaining uncovered toxic documents.

    With thousands of stems, many appear in a few toxic documents by chance. These spurious entries
    are dropped once the words that actually make those documents toxic have been selected.
    """
    coverage = Counter(
        doc for entry in INSULT_ENTRIES & set(stats) for doc in stats[entry].toxic
    )

    def get_priority(entry: str) -> tuple[float, int, str]:
        toxic, clean = stats[entry]
        counts = [
            count
            for doc, count in toxic.items()
            if coverage[doc] < _TARGET_ENTRIES_PER_DOC
        ]
        return (
            -_support(counts) * _wilson_lower_bound(counts, clean) ** 2,
            -len(entry),
            entry,
        )

    selected: set[str] = set()
    heap = sorted(map(get_priority, stats))
    while heap and heap[0][0] < 0:
        queued_priority = heapq.heappop(heap)
        entry = queued_priority[-1]
        if (current_priority := get_priority(entry)) != queued_priority:
            heapq.heappush(heap, current_priority)
        elif not any(
            entry.startswith(other) or other.startswith(entry)
            for other in selected | INSULT_ENTRIES
        ):
            selected.add(entry)
            coverage.update(stats[entry].toxic.keys())
    return {
        entry: strength
        for entry, (toxic, clean) in stats.items()
        if (strength := _wilson_lower_bound(toxic.values(), clean))
        >= _HIGH_CONFIDENCE_STRENGTH
        or entry in selected
    }


def _support(counts: Collection[int]) -> float:
    """Sum the log-scaled per-document counts, returning 0 if below the minimum thresholds.

    Repeats add support because a rare stem is unlikely to recur in one document by chance.
    """
    support = math.fsum(1 + math.log2(count) for count in counts)
    return (
        support if len(counts) >= _MIN_DOCS_COVERED and support >= _MIN_SUPPORT else 0.0
    )


def _wilson_lower_bound(toxic_counts: Collection[int], clean_count: int) -> float:
    """Return the Wilson score lower bound for the toxic fraction, at two standard deviations."""
    support = _support(toxic_counts)
    margin = 2 * math.sqrt(support * clean_count / max(1, support + clean_count) + 1)
    return (support + 2 - margin) / (support + clean_count + 4)
