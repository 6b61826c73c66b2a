"""Feature extraction for the two co-training views, with values from 0 to 1.

The content view uses only the words and ignores layout. The metadata view uses the page's source,
language and layout, and ignores which words it contains.
"""

import math
import operator
import re
from collections import Counter

from xxhash import xxh3_64_digest

# Smoothing term added to the word count, so one unusual word cannot dominate a short text.
_PLAIN_WORDS = 10

_HASH_BUCKETS_PER_CATEGORY = 32
_CHARACTER_CLASSES = (b"#$%&*+/<=>@[\\]^_`{|}~", b"0123456789", b"!?", b".,")
_SENTENCE_END_PATTERN = re.compile(r"\w[.?!。][\"')”]?$")
_NON_PROSE_PATTERN = re.compile(r"[^\w\s.,'’-]")


def extract_content_features(text: str) -> list[float]:
    """Return word shape and repetition ratios, plus their square roots to amplify small values."""
    words, data = text.split(), text.encode()
    n_words = len(words)
    length_counts = Counter(map(len, words))
    counts = [
        sum(map(str.isupper, words)),
        sum(map(str.istitle, words)),
        n_words - sum(map(str.isalpha, words)),
        n_words - len(set(words)),
        sum(map(operator.eq, words, words[1:])),
        sum(map(operator.eq, words, words[2:])),
        sum(count for length, count in length_counts.items() if length > 3),
        sum(count for length, count in length_counts.items() if length > 20),
        *(
            len(data) - len(data.translate(None, char_class))
            for char_class in _CHARACTER_CLASSES
        ),
    ]
    ratios = [min(1.0, count / (n_words + _PLAIN_WORDS)) for count in counts]
    return [*ratios, *map(math.sqrt, ratios)]


def extract_metadata_features(
    text: str, source: str | None, language: str | None
) -> list[float]:
    """Return features for the page's source, language, size, layout, title and footer."""
    lines = [line for line in map(str.strip, text.split("\n")) if line] or [""]
    ends_sentence = [bool(_SENTENCE_END_PATTERN.search(line[-3:])) for line in lines]
    return [
        *_hash_encode_category(source),
        *_hash_encode_category(language),
        *(
            math.log1p(size) / 20
            for size in (len(text), len(lines), max(map(len, lines)))
        ),
        sum(ends_sentence) / len(lines),
        1 - len(set(lines)) / len(lines),
        *_line_features(lines[0], ends_sentence[0]),
        *_line_features(lines[-1], ends_sentence[-1]),
    ]


def _hash_encode_category(category: str | None) -> list[float]:
    """Encode a category by feature hashing, setting two buckets to reduce collisions."""
    buckets = [0.0] * _HASH_BUCKETS_PER_CATEGORY
    if category is not None:
        for byte in xxh3_64_digest(category.encode())[:2]:
            buckets[byte % _HASH_BUCKETS_PER_CATEGORY] = 1.0
    return buckets


def _line_features(line: str, ends_sentence: bool) -> list[float]:
    markup_ratio = len(_NON_PROSE_PATTERN.findall(line)) / (
        len(line) + 6 * _PLAIN_WORDS
    )
    return [
        math.log1p(len(line)) / 20,
        float(ends_sentence),
        float(line.isupper()),
        math.sqrt(markup_ratio),
    ]
