"""Tests for the graph algorithms against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import pytest

from repotide.graph import communities as louvain
from repotide.graph.components import connected_components
from repotide.graph.cores import core_numbers
from repotide.graph.pagerank import pagerank
from repotide.plans import people
from repotide.plans.sql import load_statement
from tests.awkward import generate_edge_case_tables
from tests.support import open_duckdb, make_df, rows, write_export

EDGES_DDL = "src bigint, dst bigint"


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, data_dir, tmp_path):
    if request.param == "sample":
        return f"{data_dir}/sf0.01"
    return write_export(
        tmp_path,
        **(generate_edge_case_tables(seed=3) if request.param == "awkward" else {}),
    )


def review_edges(folder):
    """Count reviewed pull requests for each (author, reviewer) pair."""
    links = open_duckdb(folder).sql(load_statement("review_links"))
    return Counter(links.select("author, reviewer").fetchall())


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return adjacency


def components_by_search(edges):
    adjacency = build_adjacency(edges)
    components = set()
    while adjacency:
        component, stack = set(), [next(iter(adjacency))]
        while stack:
            component.add(node := stack.pop())
            stack.extend(adjacency.pop(node, ()))
        components.add(frozenset(component))
    return components


def cores_by_peeling(edges):
    remaining = build_adjacency(edges)
    adjacency = build_adjacency(edges)
    cores, core_number = [], 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        core_number = max(core_number, len(remaining[node]))
        cores.append((node, len(adjacency[node]), core_number))
        for neighbour in remaining.pop(node):
            remaining[neighbour].discard(node)
    return sorted(cores)


def ranks_by_power_iteration(weights, iterations=20):
    nodes = {node for edge in weights for node in edge}
    out_weights, in_weights = Counter(), Counter()
    for (src, dst), weight in weights.items():
        out_weights[src] += weight
        in_weights[dst] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [
        (n, pytest.approx(scores[n], rel=1e-10), in_weights[n]) for n in sorted(nodes)
    ]


def group_members(memberships):
    groups = defaultdict(set)
    for node, group in memberships:
        groups[group].add(node)
    return {frozenset(members) for members in groups.values()}


def modularity(edges, groups):
    adjacency = build_adjacency(edges)
    total_degree = sum(map(len, adjacency.values()))
    return sum(
        sum(len(adjacency[node] & group) for node in group) / total_degree
        - (sum(len(adjacency[node]) for node in group) / total_degree) ** 2
        for group in groups
    )


def random_edges(num_nodes, num_edges, first=0):
    rng = random.Random(num_edges)
    return [
        (first + rng.randrange(num_nodes), first + rng.randrange(num_nodes))
        for _ in range(num_edges)
    ]


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    chain = [(i, i + 1) for i in range(2000)]
    star = [(3000, 3000 + i) for i in range(500)] * 2
    edges = chain + star + random_edges(400, 220, first=5000)
    actual = rows(connected_components(make_df(spark, EDGES_DDL, edges)))
    assert group_members(actual) == components_by_search(edges)
    assert len(actual) == len(build_adjacency(edges))


@pytest.mark.parametrize("patience", [1, 25])
def test_core_numbers_of_cliques_with_tails(spark, patience):
    tail = [(i, i + 1) for i in range(5, 15)]
    edges = [
        *combinations(range(6), 2),
        *tail,
        (1, 0),
        (3, 3),
        *random_edges(60, 200, first=20),
    ]
    assert rows(
        core_numbers(make_df(spark, EDGES_DDL, edges), patience)
    ) == cores_by_peeling(edges)


def test_core_numbers_of_long_cycle_with_long_tail(spark):
    cycle = [(i, (i + 1) % 500) for i in range(500)]
    edges = cycle + [(i, i + 1) for i in range(499, 2500)]
    assert rows(core_numbers(make_df(spark, EDGES_DDL, edges))) == cores_by_peeling(
        edges
    )


@pytest.mark.parametrize("iterations", [0, 1, 3])
def test_pagerank_redistributes_dangling_node_scores(spark, iterations):
    weights = {(1, 2): 3, (1, 3): 1, (2, 3): 2, (4, 1): 1, (5, 6): 1, (6, 5): 7}
    edges = make_df(
        spark,
        f"{EDGES_DDL}, weight bigint",
        [(*edge, w) for edge, w in weights.items()],
    )
    assert rows(pagerank(edges, iterations)) == ranks_by_power_iteration(
        weights, iterations
    )


def test_louvain_recovers_loosely_connected_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 36, 6)]
    inter_clique_edges = [(clique[0], (clique[0] + 7) % 36) for clique in cliques]
    edges = (
        [pair for clique in cliques for pair in combinations(clique, 2)]
        + inter_clique_edges
        + [(100, 101)]
    )
    actual = rows(
        louvain.communities(make_df(spark, EDGES_DDL, edges)).select("node", "group")
    )
    assert group_members(actual) == {*map(frozenset, cliques), frozenset({100, 101})}


def test_louvain_iterates_to_convergence_on_long_cycle(spark):
    cycle = [(node, (node + 1) % 3000) for node in range(3000)]
    with patch.object(louvain, "_offers", wraps=louvain._offers) as offers_spy:
        actual = rows(
            louvain.communities(make_df(spark, EDGES_DDL, cycle)).select(
                "node", "group"
            )
        )
    assert offers_spy.call_count > 20
    assert modularity(cycle, group_members(actual)) > 0.99 * (1 - 2 / 3000**0.5)


def test_influence_rank(spark, folder):
    expected = ranks_by_power_iteration(review_edges(folder))
    assert rows(people.reviewer_influence_rank(spark, folder)) == expected


def test_network_cores(spark, folder):
    expected = cores_by_peeling(review_edges(folder))
    assert rows(people.review_network_cores(spark, folder)) == expected


def test_review_communities(spark, folder):
    edges = review_edges(folder)
    actual = rows(people.review_communities(spark, folder))
    communities = group_members((login, community) for login, _, community, _ in actual)
    adjacency = build_adjacency(edges)
    components = components_by_search(edges)
    assert [row[0] for row in actual] == sorted(adjacency)
    assert actual == sorted(
        (login, len(adjacency[login]), min(members), len(members))
        for members in communities
        for login in members
    )
    assert all(
        any(members <= component for component in components) for members in communities
    )
    if folder.endswith("sf0.01"):
        assert modularity(edges, communities) >= 0.5
