"""Candidate detection and feature extraction for the secret classifier."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from repotide.llm.columns import (
    array_sum,
    bind_once,
    count_characters,
    count_matches,
    extract_matches,
)

CONTEXT_CHARS = 48

# Matches a private key block, a password in a URL, a value after `=` or `:`, or a long token that
# is not a plain word.
CANDIDATE_PATTERN = "|".join(
    (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]*+"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        r"(?<=[=: \"'])(?=[^\s\"'])(?:"
        r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{3,}+(?=@)|"
        r"(?<=[=:] ?[\"']?)(?!//|-----)[^\s\"',;&()]{6,}+(?!\())",
        r"(?<![\w+/-])(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]++={0,2}",
    )
)

# Key and token prefixes of widely used services.
_KNOWN_PREFIX_PATTERN = (
    r"^(A[KS]IA[A-Z0-9]{16}$|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k[_-]|AIza|eyJ"
    r"|-----BEGIN)"
)

# Positive and negative signals for a secret in a candidate's context, value and file path.
_SECRET_KEYWORD_PATTERN = "passw|pwd|secret|token|key|auth|bearer|credential"
_BENIGN_KEYWORD_PATTERN = (
    r"commit|sha\d*\b|md5|checksum|digest|hash|uuid|etag|version|(\b|_)id\b|public"
)
_PLACEHOLDER_PATTERN = (
    r"example|your|change_?me|xxxx|\*{4}|dummy|placeholder|^[$%][{(A-Z]|^[<\[{]"
)
_CONFIG_PATH_PATTERN = (
    r"\.env|config|settings|secret|credential|\.(ya?ml|ini|pem|properties)$"
)
_SAMPLE_PATH_PATTERN = r"test|example|sample|fixture|docs?/|\.(md|lock|sum)$"

# Common words in prose and source code.
DICTIONARY = """
    abstract access account add admin and api app application array auth base buffer build cache
    change check class client code com config connection content context control count create
    current data database default delete document element enable end environment error event example
    factory false field file filter for form format from function get group handle header here home
    host html http image index info input instance inter internal ion item json key label length lib
    line link list load local log main manager map max message method min model module name new node
    none not null number object option order out page param password path point port process project
    property provider public query read request require resource response result return run secret
    server service session set setting size source src start state status store stream string system
    table test text the this time token true type update url user util value version view window
    with write your
""".split()

_PREFIX_SUM_BLOCK_SIZE = 256


def find_candidates(text: Column) -> Column:
    """Return candidate secrets as an array of `struct<start, value, before, after>`.

    `start` is a zero-based code point offset.
    """

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        strides = F.zip_with(
            values, gaps, lambda value, gap: F.length(value) + F.length(gap)
        )

        def build_candidate(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(values[index])).alias("start"),
                values[index].alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        return F.transform(
            bind_once(F.array_compact(strides), _prefix_sums), build_candidate
        )

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            values
        )
        return F.struct(values.alias("values"), gaps.alias("gaps"))

    return bind_once(
        bind_once(extract_matches(text, CANDIDATE_PATTERN), with_gaps), locate_matches
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums using block totals, to stay efficient with many candidates."""

    def block_sum(block: Column, length: Column | int) -> Column:
        return array_sum(F.slice(numbers, block * _PREFIX_SUM_BLOCK_SIZE + 1, length))

    def accumulate(block_totals: Column) -> Column:
        def prefix_sum_at(_: Column, index: Column) -> Column:
            block = F.floor(index / _PREFIX_SUM_BLOCK_SIZE)
            preceding_total = array_sum(F.slice(block_totals, 1, block))
            return preceding_total + block_sum(
                block, index % _PREFIX_SUM_BLOCK_SIZE + 1
            )

        return F.transform(numbers, prefix_sum_at)

    blocks = F.sequence(F.lit(0), F.floor(F.size(numbers) / _PREFIX_SUM_BLOCK_SIZE))
    return bind_once(
        F.transform(blocks, lambda block: block_sum(block, _PREFIX_SUM_BLOCK_SIZE)),
        accumulate,
    )


def candidate_features(
    candidate: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    """Return features for length, character transitions, dictionary coverage, path and context."""
    value, before, after, path = (
        F.coalesce(part, F.lit(""))
        for part in (candidate["value"], candidate["before"], candidate["after"], path)
    )
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    transition_pattern = r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[\W_](?=[^\W_])"
    last_word = F.regexp_extract(F.lower(before), r"([\w.-]+)[^\w\n]*$", 1)
    context = F.lower(F.concat_ws(" ", before, after))
    features = (
        length,
        count_matches(value, transition_pattern) / length,
        count_matches(value, r"[A-Za-z](?=\d)|\d(?=[A-Za-z])") / length,
        count_matches(value, r"(.)(?=\1)") / length,
        *(
            count_characters(value, char_class) / length
            for char_class in (r"\d", "A-Z", r"\p{XDigit}", r"\W_")
        ),
        count_characters(F.lower(value), "aeiou") / length,
        1 - F.length(F.regexp_replace(F.lower(value), dictionary_pattern, "")) / length,
        value.rlike(_KNOWN_PREFIX_PATTERN),
        value.rlike(f"(?i){_PLACEHOLDER_PATTERN}"),
        F.lower(path).rlike(_CONFIG_PATH_PATTERN),
        F.lower(path).rlike(_SAMPLE_PATH_PATTERN),
        last_word.rlike(_SECRET_KEYWORD_PATTERN) | before.rlike(r"://[^\s:/@]+:$"),
        last_word.rlike(_BENIGN_KEYWORD_PATTERN),
        context.rlike(_SECRET_KEYWORD_PATTERN),
        context.rlike(_BENIGN_KEYWORD_PATTERN),
        before.rlike(r"[=:] ?[\"']?$"),
    )
    return F.array(*(feature.cast("double") for feature in features))
