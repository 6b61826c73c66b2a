"""Test license matching against reference cosine similarity, and inheritance in a synthetic file tree."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from repotide.llm.license_scan import scan_licenses
from repotide.llm.license_templates import NO_LICENSE, TEMPLATES
from repotide.llm.tables import read_documents
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_documents, generate_text
from tests.support import make_df, rows

FILES_DDL = "doc_id bigint, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def files(spark, records):
    return make_df(spark, FILES_DDL, [(i, *record) for i, record in enumerate(records)])


def test_detects_every_template_in_wrapped_comment(spark):
    def make_source_file(template):
        comment = textwrap.indent(textwrap.fill(template, 70), "# ")
        return f"# Copyright 2026 Some One\n#\n{comment}\n\n{generate_text(0, 300)}"

    result = scan_licenses(
        files(spark, [("a.py", make_source_file(text)) for _, text in TEMPLATES])
    )
    assert [row.license for row in result.orderBy("doc_id").collect()] == [
        name for name, _ in TEMPLATES
    ]


def test_matches_custom_template_without_license_keywords(spark):
    template = "Anyone may use this stuff and in return buy the maintainers a beer."
    records = [
        ("a/header.py", f"# {template}\n\n{generate_text(0, 300)}"),
        ("b/LICENSE", template.replace("maintainers", "authors")),
        ("c/thanks.txt", "Our thanks go to all maintainers."),
        ("d/LICENSE", None),
    ]
    result = scan_licenses(
        files(spark, records), [*TEMPLATES, ("Beer", template), ("Blank", "")]
    )
    assert [row.license for row in result.orderBy("doc_id").collect()] == [
        "Beer"
    ] * 2 + [None] * 2


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "copyright red red blue"),
        ("B", "copyright green blue"),
        ("C", "yellow"),
    ]

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def vectorize(text):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        return {
            term: (1 + math.log(count)) * (1 + math.log(3 / doc_freq.get(term, 3)))
            for term, count in count_terms(text).items()
        }

    def cosine(left, right):
        dot = sum(weight * right.get(term, 0) for term, weight in left.items())
        return dot / math.hypot(*left.values()) / math.hypot(*right.values())

    texts = ["copyright red blue", "green green copyright pink", "copyright yellow"]
    result = scan_licenses(
        files(spark, [("f", text) for text in texts]), templates, 0.01
    )
    for text, row in zip(texts, result.orderBy("doc_id").collect(), strict=True):
        best_match = max(
            (cosine(vectorize(text), vectorize(template)), name)
            for name, template in templates
        )
        assert (row.similarity, row.license) == (
            pytest.approx(best_match[0], abs=1e-6),
            best_match[1],
        )


def test_detects_notices_without_license_or_copyright_keywords(spark):
    notices = [
        ("Content is available under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0", 0.94),
        ("CC BY-SA 4.0", "CC-BY-SA-4.0", 0.92),
        ("Released under CC BY-NC 4.0.", "CC-BY-NC-4.0", 0.81),
        (
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
            0.76,
        ),
        ("Released under MIT.", "MIT", 0.76),
    ]
    records = [
        ("a.md", f"{generate_text(0)}\n{notice}\n{generate_text(1)}")
        for notice, *_ in notices
    ]
    result = scan_licenses(files(spark, [*records, ("LICENSE", APACHE)])).filter(
        "path = 'a.md'"
    )
    assert rows(
        result.select("doc_id", "license", F.round("similarity", 2), "origin")
    ) == [(i, *expected, "header") for i, (_, *expected) in enumerate(notices)]


@pytest.mark.parametrize("min_similarity", [0.2, 0.6, 1.0])
def test_passage_pruning_preserves_all_matches(spark, min_similarity):
    def tokenize(text):
        return re.findall(r"[a-z]+|\d+(?:\.\d+)?", text.lower().replace(".0", ""))

    def count_terms(text):
        return Counter([*tokenize(text), *pairwise(tokenize(text))])

    doc_freq = Counter(
        term for _, template in TEMPLATES for term in count_terms(template)
    )
    idf = {
        term: 1 + math.log(len(TEMPLATES) / count) for term, count in doc_freq.items()
    }

    def to_unit_vector(text):
        vector = {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in count_terms(text).items()
        }
        norm = math.hypot(*vector.values())
        return {term: weight / norm for term, weight in vector.items()}

    template_vectors = [to_unit_vector(template) for _, template in TEMPLATES]

    def get_expected_similarity(text):
        term_weights = to_unit_vector(text).items()
        best = max(
            sum(weight * vector.get(term, 0) for term, weight in term_weights)
            for vector in template_vectors
        )
        return (
            pytest.approx(best, abs=1e-6) if round(best, 6) >= min_similarity else None
        )

    # Synthetic test data: the templates with words dropped at random.
    rng = random.Random(0)
    texts = [
        " ".join(word for word in tokenize(template) if rng.random() < keep_probability)
        for _, template in TEMPLATES
        for keep_probability in (0.2, 0.4, 0.5, 0.6, 0.7, 0.8, 1)
    ]
    result = scan_licenses(
        files(spark, [("f", text) for text in texts]), TEMPLATES, min_similarity
    )
    similarities = [row.similarity for row in result.orderBy("doc_id").collect()]
    assert similarities == [get_expected_similarity(text) for text in texts]


def test_detects_notice_spanning_paragraphs(spark):
    texts = [
        "CC\n\nBY\n\nSA\n\n4.0",
        f"Licensed under\n\n{generate_text(0)}\n\nthe ISC License.",
    ]
    result = scan_licenses(
        files(spark, [("f", text) for text in texts]), TEMPLATES, 0.9
    )
    assert rows(result.select("doc_id", "license", F.round("similarity", 2))) == [
        (0, "CC-BY-SA-4.0", 0.92),
        (1, "ISC", 1.0),
    ]


def test_files_without_notice_inherit_from_nearest_license_file(spark):
    cases = [
        ("r/LICENSE", MIT, ("MIT", "license_file", "r/LICENSE")),
        ("r/a.py", "code", ("MIT", "inherited", "r/LICENSE")),
        ("/r//./x/y/z/b.py", None, ("MIT", "inherited", "r/LICENSE")),
        (
            "r/lib/Copying.txt",
            APACHE,
            ("Apache-2.0", "license_file", "r/lib/Copying.txt"),
        ),
        ("r/lib/deep/c.py", "", ("Apache-2.0", "inherited", "r/lib/Copying.txt")),
        (
            "r/library/d.py",
            "Ask for permission first.",
            ("MIT", "inherited", "r/LICENSE"),
        ),
        (
            "r/e.py",
            f"{generate_text(1, 9000)}\n{APACHE}",
            ("Apache-2.0", "header", "r/e.py"),
        ),
        (
            "r/f.c",
            "// SPDX-License-Identifier: Zlib OR ISC",
            ("Zlib OR ISC", "header", "r/f.c"),
        ),
        ("r/own/LICENSE.md", "Ours alone.", (None, "license_file", "r/own/LICENSE.md")),
        ("r/own/g.py", "code", (None, "inherited", "r/own/LICENSE.md")),
        ("s/h.py", f"All rights reserved.\n{MIT}", ("MIT", "header", "s/h.py")),
        (
            "s/i.py",
            "(c) 2026 Some One. All rights reserved.",
            (NO_LICENSE, "header", "s/i.py"),
        ),
        ("s/j.py", "She lost her driving licence under the sofa.", (None, None, None)),
        ("t/LICENSE-1", MIT, ("MIT", "license_file", "t/LICENSE-1")),
        ("t/LICENSE-2", APACHE, ("Apache-2.0", "license_file", "t/LICENSE-2")),
        ("t/k.py", "code", ("Apache-2.0", "inherited", "t/LICENSE-2")),
        (None, MIT, ("MIT", "header", None)),
        (None, None, (None, None, None)),
    ]
    files_df = files(spark, [case[:2] for case in cases])
    result = scan_licenses(files_df.union(files_df)).select(
        "doc_id", "license", "origin", "stated_in"
    )
    assert rows(result) == [(i, *case[2]) for i, case in enumerate(cases) for _ in "12"]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "license", "origin").withColumn(
        "path", F.col("source")
    )
    actual = scan_licenses(
        docs.unionByName(files(spark, [("LICENSE", MIT)]), True)
    ).collect()
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    assert all(row.license == (None if row.path is None else "MIT") for row in actual)
    assert scan_licenses(files(spark, [])).count() == 0


def test_detects_notices_in_sample_corpus(spark, data_dir):
    notices = {
        MIT: "MIT",
        APACHE: "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": NO_LICENSE,
    }
    docs = read_documents(spark, f"{data_dir}/sf0.01").withColumn(
        "path", F.col("source")
    )
    assert rows(scan_licenses(docs).select("doc_id", "license")) == [
        (
            doc_id,
            next((name for notice, name in notices.items() if notice in text), None),
        )
        for doc_id, text in rows(docs.select("doc_id", "text"))
    ]
