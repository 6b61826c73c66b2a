"""Exact k-core decomposition by h-index iteration (Montresor, De Pellegrini and Miorandi, 2013)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repotide.functions.arithmetic import total
from repotide.graph.components import connected_components
from repotide.graph.edges import Adjacency, to_bidirectional, to_undirected
from repotide.sources.scratch import Workspace, materialize


def core_numbers(edges: DataFrame, collapse_interval: int = 25) -> DataFrame:
    """Return each non-isolated `node` with its `degree` and `core` number.

    A node's degree is an upper bound on its core number. Each iteration lowers the bound to the
    largest k such that at least k neighbours have a bound of k or more, converging to the exact
    core number. Updates propagate along a chain by only one node per iteration, so chains are
    collapsed every `collapse_interval` iterations.
    """
    with Workspace(edges.sparkSession, "cores") as workspace:
        graph = Adjacency(workspace, to_bidirectional(to_undirected(edges)))
        degrees = graph.edges.groupBy("src").count().toDF("node", "degree")
        bounds, bound_sum = degrees.toDF("node", "core"), None
        while True:
            for _ in range(collapse_interval):
                new_bounds, previous_sum = _h_index(graph.carrying(bounds)), bound_sum
                bounds, bound_sum = workspace.save_measured(
                    new_bounds, total("core"), replacing=bounds
                )
                if bound_sum == previous_sum:
                    return materialize(degrees.join(bounds, "node"), "cores")
            new_bounds = _collapse_chains(graph, bounds)
            bounds, bound_sum = workspace.save_measured(
                new_bounds, total("core"), replacing=bounds
            )


def _h_index(messages: DataFrame) -> DataFrame:
    """Compute the h-index of the neighbours' bounds for each node.

    Each window partition has one row per distinct bound, so fewer than 3 sqrt(m) rows for m edges.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("core"))
    )
    return (
        messages.groupBy(F.col("dst").alias("node"), "core")
        .count()
        .withColumn("supported", F.least("core", cumulative_count))
        .groupBy("node")
        .agg(F.max("supported").alias("core"))
    )


def _collapse_chains(graph: Adjacency, bounds: DataFrame) -> DataFrame:
    """Apply in one step the bound decrements that would otherwise cascade over many iterations.

    A node is critical if it has no more supporting neighbours than its bound requires. Its bound
    drops whenever an equal bound at a neighbour does, so a whole connected component of critical
    nodes with equal bounds is decremented if any member already has too little support.
    """
    own_bound = F.col("own")
    edges_with_bounds = graph.carrying(bounds).join(bounds.toDF("dst", "own"), "dst")
    supporting_edges = edges_with_bounds.filter(F.col("core") >= own_bound)
    critical_nodes = (
        supporting_edges.groupBy("dst", "own")
        .count()
        .filter(F.col("count") <= own_bound)
    )
    components = connected_components(
        supporting_edges.filter(own_bound == F.col("core"))
        .join(critical_nodes.select("dst"), "dst", "left_semi")
        .join(critical_nodes.select("dst").toDF("src"), "src", "left_semi")
    )
    deficient_nodes = (
        critical_nodes.filter(F.col("count") < own_bound).select("dst").toDF("node")
    )
    affected_components = (
        components.join(deficient_nodes, "node").select("component").distinct()
    )
    decrements = components.join(affected_components, "component").select(
        "node", F.lit(1).alias("fall")
    )
    new_bound = F.col("core") - F.coalesce("fall", F.lit(0))
    return bounds.join(decrements, "node", "left").select(
        "node", new_bound.alias("core")
    )
