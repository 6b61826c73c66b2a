"""Test span hashes, common extensions and fingerprints against direct string comparison."""

import random
from itertools import product
from os.path import commonprefix

import numpy as np
from pyspark.sql import functions as F

from repotide.llm.fingerprints import (
    common_affixes,
    common_extensions,
    fingerprint,
    fingerprint_similarity,
    span_hashes,
)
from repotide.llm.prefix_hashes import RollingHasher
from tests.llm.corpora import (
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, collect_in_order


def make_pairs_array(pairs):
    structs = (
        f"struct(int({first}) AS a, int({second}) AS b)" for first, second in pairs
    )
    return F.expr(f"array({', '.join(structs)})")


def test_span_hashes_are_equal_iff_substrings_are_equal(spark):
    texts = ["ab\0ab\U0001f600ab\0\0", "\U0001f600abab\0"]
    spans = list(product(range(-1, 11), range(-1, 5)))
    actual = collect_in_order(
        documents(spark, texts).select(
            span_hashes(F.col("text"), make_pairs_array(spans))
        )
    )
    substring_hashes = set()
    for text, (hashes,) in zip(texts, actual):
        for (start, length), value in zip(spans, hashes, strict=True):
            in_bounds = min(start, length) >= 0 and start + length <= len(text)
            substring_hashes.add(
                (text[start : start + length] if in_bounds else None, value)
            )
    assert (None, None) in substring_hashes
    assert (
        len(substring_hashes)
        == len(dict(substring_hashes))
        == len({value for _, value in substring_hashes})
    )


def test_common_extensions_match_common_prefix_lengths(spark):
    rng = random.Random(0)
    texts = [tuple("".join(rng.choices("aaaé", k=40)) for _ in "12") for _ in range(5)]
    texts += [(None, "a"), ("a" * 200_000 + "b", "a" * 300_000)]
    starts = list(product(range(0, 45, 4), repeat=2))
    starts_col = make_pairs_array([*starts, (-1, 0), ("NULL", 0)])
    result = make_df(spark, "one string, other string", texts).select(
        common_extensions(F.col("one"), F.col("other"), starts_col)
    )
    assert collect_in_order(result) == [
        (
            [len(commonprefix([(left or "")[i:], right[j:]])) for i, j in starts]
            + [0, 0],
        )
        for left, right in texts
    ]


def test_thue_morse_strings_do_not_cause_overflow_collisions():
    thue_morse = np.array([i.bit_count() % 2 for i in range(8192)])
    half_hashes = RollingHasher().prefixes(thue_morse).spans(np.array([0, 4096]), 4096)
    assert half_hashes[0] != half_hashes[1]


def test_similarity_is_common_affix_ratio_rounded_down(spark):
    text = generate_text(1, 400)[:1024]
    cases = [
        (text, text, 1.0),
        (None, "", 1.0),
        ("", text, 0.0),
        (text, text[:512] + "#" * 512, 0.5),
        (text, "#" * 768 + text[768:], 0.25),
        (text, text[:300] + "#" + text[301:], (256 + 512) / 1024),
        (text, text[:100], 96 / 1024),
        (text, text.swapcase() + "#", 0.0),
        ("aaaa", "aaaaa", 0.8),
    ]
    pairs = make_df(spark, "one string, other string", [case[:2] for case in cases])
    left = fingerprint(F.col("one"))
    right = fingerprint(F.col("other"))
    null_col = F.lit(None).cast("string")
    result = pairs.select(
        fingerprint_similarity(left, right),
        fingerprint_similarity(right, left),
        fingerprint_similarity(left, null_col),
    )
    assert collect_in_order(result) == [
        (similarity, similarity, None) for *_, similarity in cases
    ]


def test_common_affixes_are_exact(spark):
    text = generate_text(1, 400)[:1024]
    # The corrupted copies are synthetic test data.
    cases = [
        (text, text, (1024, 1024, 1.0)),
        (None, "", (0, 0, 1.0)),
        (None, text, (0, 0, 0.0)),
        (text, text[:100] + "#", (100, 0, 100 / 1024)),
        (text[:766], text[:383] + "#" * 383, (383, 0, 0.5)),
        ("aaaa", "aaaaa", (4, 4, 0.8)),
        ("\U0001f600é-\0", "\U0001f600é\0", (2, 1, 0.75)),
        ("a" * 200_001 + "b", "a" * 300_000, (200_001, 0, 200_001 / 300_000)),
    ]
    for i in range(1024):
        cases.append((text, f"{text[:i]}#{text[i + 1 :]}", (i, 1023 - i, 1023 / 1024)))
    pairs = make_df(spark, "one string, other string", [case[:2] for case in cases])
    left, right = F.col("one"), F.col("other")
    result = pairs.select(common_affixes(left, right), common_affixes(right, left))
    expected = [
        dict(zip(("prefix", "suffix", "share"), affixes)) for *_, affixes in cases
    ]
    assert collect_in_order(result) == [(affixes, affixes) for affixes in expected]


def test_handles_edge_case_rows_and_empty_input(spark):
    result = make_edge_case_documents(spark, "print").withColumn(
        "print", fingerprint(F.col("text"))
    )
    assert_input_preserved(result)
    fingerprints = {
        (row.text or "", row.print) for row in result.repartition(3).collect()
    }
    assert (
        len(fingerprints)
        == len(dict(fingerprints))
        == len({value for _, value in fingerprints})
    )
    assert all(
        value.startswith(f"{len(text)}:") and len(value) < 700
        for text, value in fingerprints
    )
    assert documents(spark, []).select(fingerprint(F.col("text"))).collect() == []
