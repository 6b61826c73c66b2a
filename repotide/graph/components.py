"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.graph.edges import (
    to_bidirectional,
    flatten_levels,
    relabel,
    to_undirected,
)
from repotide.sources.scratch import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` linked to another with its `component`, identified by a member node.

    Each iteration assigns every node to the node with the smallest hash among itself and its
    neighbours, then contracts each group into a single node. This removes a constant fraction of
    nodes regardless of topology, so even a long chain takes a logarithmic number of iterations.
    """
    with Workspace(edges.sparkSession, "components") as workspace:
        levels, undirected_edges = [], None
        while True:
            undirected_edges, edge_count = workspace.save_measured(
                to_undirected(edges), F.count("*"), replacing=undirected_edges
            )
            if levels and not edge_count:
                break
            levels.append(
                workspace.save(_find_min_neighbour(undirected_edges, seed=len(levels)))
            )
            edges = relabel(undirected_edges, levels[-1])
        return materialize(
            flatten_levels(levels).toDF("node", "component"), "components"
        )


def _find_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("src", "dst")
    )
    min_hash_node = F.min(F.least(*hashed_endpoints))["node"]
    return (
        to_bidirectional(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(min_hash_node.alias("group"))
    )
