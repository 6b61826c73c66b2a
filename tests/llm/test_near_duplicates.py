"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from repotide.llm import chosen_paths, queries
from repotide.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from repotide.llm.shingles import shingle_set
from repotide.llm.tables import read_documents
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import rows

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
    } - {()}


def cluster_by_brute_force(texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    groups = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (i, len(shingle_sets[i]), group, i == group) for i, group in enumerate(groups)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("depth", [12, 28])
def test_trees_meet_recall_at_threshold_and_separate_dissimilar_sets(depth):
    rng = np.random.default_rng(0)
    passes = [range(i, i + 4) for i in range(0, depth, 4)]
    roots = chosen_paths.choose_tree_roots(0.8, depth, recall=0.9)

    def estimate_collision_rate(overlap):
        collisions = 0
        for _ in range(600):
            values = rng.integers(2**63, size=100, dtype=np.uint64)
            size = (100 + overlap) // 2
            signatures = [
                chosen_paths.minhash_signature(subset)
                for subset in (values[:size], values[-size:])
            ]
            shared_nodes = roots
            for levels in passes:
                reached_nodes = (
                    chosen_paths.descend(signature, shared_nodes, levels, 0.8)
                    for signature in signatures
                )
                shared_nodes = np.intersect1d(*reached_nodes)
            collisions += bool(shared_nodes.size)
        return collisions / 600

    assert 0.87 < estimate_collision_rate(80) < 0.96
    assert estimate_collision_rate(30) == 0


def test_handles_threshold_transitivity_case_and_short_texts(spark):
    words = [f"w{i}" for i in range(200)]
    spans = [(0, 43), (0, 53), (100, 142), (100, 153), (0, 65), (0, 80)]
    texts = [" ".join(words[start:end]) for start, end in spans]
    texts += [
        "One two",
        "one\t\x0bTWO\n",
        "two one",
        "É a",
        "é a",
        "a b",
        "a b",
        "",
        "",
        None,
    ]
    result = near_duplicate_groups(documents(spark, texts), shingle_words=4).select(
        *COLUMNS
    )
    assert rows(result) == cluster_by_brute_force(texts, 4)
    assert [row[2] for row in rows(result)] == [0, 0, 2, 3, 0, 0, 6, 6, *range(8, 16)]


@pytest.mark.parametrize(("node_rows", "max_depth"), [(8, 6), (128, 12)])
def test_large_clusters_with_borderline_pairs_match_brute_force(
    spark, node_rows, max_depth
):
    rng = random.Random(0)
    base = generate_text("base", 150)
    other = generate_text("other", 100)
    texts = [apply_random_edits(base, rng, rng.randrange(1, 7)) for _ in range(200)]
    texts += [apply_random_edits(other, rng, rng.randrange(4)) for _ in range(40)]
    texts += [other[:400] + generate_text(i, rng.randrange(40)) for i in range(80)]
    texts += [generate_text("copy")] * 150
    rng.shuffle(texts)
    result = near_duplicate_groups(
        documents(spark, texts), node_rows=node_rows, max_depth=max_depth
    )
    assert rows(result.select(*COLUMNS)) == cluster_by_brute_force(texts, 5)


def test_forks_templated_documents_but_not_near_duplicate_clusters():
    def should_fork(texts):
        signatures = [
            chosen_paths.minhash_signature(shingle_set(text.encode(), 5))
            for text in texts
        ]
        return chosen_paths.worth_forking(signatures, 0.8)

    template = generate_text("template", 100)
    assert should_fork(f"{template} {generate_text(i, 70)}" for i in range(12))
    assert not should_fork(f"{template} {generate_text(i, 35)}" for i in range(12))
    assert not should_fork(f"{template} {generate_text(i, 5)}" for i in range(12))
    assert not should_fork([template])


def test_finds_near_duplicates_among_templated_documents(spark):
    rng = random.Random(0)
    template = generate_text("template", 100)
    texts = [f"{template} {generate_text(i, 55)}" for i in range(500)]
    texts += [
        apply_random_edits(text, rng, rng.randrange(1, 5))
        for text in texts[:60] + texts[:1] * 40
    ]
    result = near_duplicate_groups(documents(spark, texts), node_rows=24)
    assert rows(result.select(*COLUMNS)) == cluster_by_brute_force(texts, 5)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark, "keeper", *COLUMNS[1:])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated) == rows(docs.distinct())
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_handles_null_and_duplicate_ids(spark):
    texts = [
        (None, generate_text(1)),
        (7, generate_text(1)),
        (7, generate_text(1)),
        (7, generate_text(2)),
        (3, generate_text(2)),
    ]
    result = near_duplicate_groups(documents(spark, [*texts, (None, generate_text(3))]))
    assert rows(result.select("doc_id", "component_id", "kept")) == [
        (None, None, True),
        (None, 7, False),
        (3, 3, True),
        (7, 3, False),
        *[(7, 7, True)] * 2,
    ]


def test_sample_corpus_matches_brute_force(spark, data_dir):
    _, texts = zip(
        *rows(read_documents(spark, f"{data_dir}/sf0.01").select("doc_id", "text"))
    )
    assert rows(
        queries.duplicate_groups(spark, f"{data_dir}/sf0.01")
    ) == cluster_by_brute_force(texts, 4)
