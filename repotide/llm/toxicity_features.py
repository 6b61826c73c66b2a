"""Dense feature extraction for toxicity classification."""

import re
import string
from bisect import bisect_left

import ahocorasick

from repotide.llm.lexicon import INSULT_ENTRIES, SECOND_PERSON, normalize_words

_STRENGTH_TIERS = (0.3, 0.45, 0.6, 0.9)
_PROXIMITY_CHARS = 30

# Digits and symbols used as substitutes for letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_OBFUSCATED_PATTERN = re.compile(r"[013457@$!*](?<=[^\W\d_].)[013457@$!*]*[^\W\d_]")
_SPELLED_OUT_PATTERN = re.compile(r" \w \w \w(?: \w)+(?= )")
_CAPITALS = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()


class ToxicityFeatureExtractor:
    """Extract a feature vector from a full text using a learned entry-to-strength lexicon."""

    def __init__(self, lexicon: dict[str, float]):
        self._strengths = lexicon | dict.fromkeys(INSULT_ENTRIES, 1.0)
        self._pronouns = {f" {word} " for word in SECOND_PERSON}
        self._matcher = ahocorasick.Automaton()
        for entry in [*self._strengths, *self._pronouns]:
            self._matcher.add_word(entry, entry)
        self._matcher.make_automaton()

    def __call__(self, text: str) -> list[float]:
        """Compute lexicon, second-person proximity, casing, punctuation and obfuscation features.

        All features are normalized by length, since long texts contain some matches by chance.
        Lexicon densities are computed with and without the first match, which may also be spurious
        in a short text.
        """
        normalized = normalize_words(text)
        num_words = max(1, normalized.count(" ") - 1)
        matches, pronoun_offsets = self._find(normalized)
        deobfuscated_words = _deobfuscate_words(text, normalized)
        obfuscated_matches, _ = self._find(
            normalize_words(" ".join(deobfuscated_words))
        )
        strengths = [*matches.values(), *obfuscated_matches.values()]
        tier_counts = [
            sum(strength >= tier for strength in strengths) for tier in _STRENGTH_TIERS
        ]
        targeted_strength = sum(
            strength
            for offset, strength in matches.items()
            if _is_near(offset, pronoun_offsets)
        )
        data = text.encode()
        return [
            *(count / num_words for count in tier_counts),
            *(max(0, count - 1) / num_words for count in tier_counts),
            sum(strength**2 for strength in strengths) / num_words,
            len(pronoun_offsets) / num_words,
            targeted_strength / num_words,
            _byte_ratio(data, _CAPITALS),
            _byte_ratio(data, _PUNCTUATION),
            _byte_ratio(data, b"!?"),
            len(deobfuscated_words) / num_words,
            len(obfuscated_matches) / num_words,
        ]

    def _find(self, normalized: str) -> tuple[dict[int, float], list[int]]:
        """Return the maximum match strength per offset and the second-person pronoun offsets."""
        matches, pronoun_offsets = {}, []
        for end, entry in self._matcher.iter(normalized):
            start = end - len(entry)
            if entry in self._pronouns:
                pronoun_offsets.append(start)
            else:
                matches[start] = max(matches.get(start, 0.0), self._strengths[entry])
        return matches, pronoun_offsets


def _deobfuscate_words(text: str, normalized: str) -> list[str]:
    """Return the decoded forms of obfuscated words such as `1d10t` and `i.d.i.o.t`."""
    leetspeak_words = (
        filter(_OBFUSCATED_PATTERN.search, text.split())
        if _OBFUSCATED_PATTERN.search(text)
        else ()
    )
    return [
        *(word.rstrip("!").translate(_LEETSPEAK_TABLE) for word in leetspeak_words),
        *(
            letters.replace(" ", "")
            for letters in _SPELLED_OUT_PATTERN.findall(normalized)
        ),
    ]


def _is_near(offset: int, sorted_offsets: list[int]) -> bool:
    index = bisect_left(sorted_offsets, offset - _PROXIMITY_CHARS)
    return (
        index < len(sorted_offsets)
        and sorted_offsets[index] <= offset + _PROXIMITY_CHARS
    )


def _byte_ratio(data: bytes, target_bytes: bytes) -> float:
    return (len(data) - len(data.translate(None, target_bytes))) / max(1, len(data))
