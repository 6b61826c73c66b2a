"""Louvain community detection (Blondel, Guillaume, Lambiotte and Lefebvre, 2008)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotide.functions.arithmetic import total
from repotide.graph.edges import (
    to_bidirectional,
    flatten_levels,
    relabel,
    to_undirected,
)
from repotide.operators.combine import join_summary, disable_broadcast
from repotide.sources.scratch import Workspace, materialize

# Initial and maximum fraction of nodes allowed to move per iteration within a level.
_INITIAL_MOVE_FRACTION = 0.5
_MAX_MOVE_FRACTION = 0.8


def communities(edges: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Return each non-isolated `node` with its `degree` and community (`group`).

    Nodes move to the neighbouring community with the highest modularity gain, then communities are
    aggregated into the nodes of the next level. A level ends only when the total gain of all
    candidate moves is below `min_gain`, and the algorithm stops only after a level with no moves.
    Nodes move only along edges, so disconnected nodes never share a community.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    with Workspace(edges.sparkSession, "communities") as workspace:
        arcs = to_bidirectional(to_undirected(edges)).withColumn("weight", F.lit(1))
        arcs, graph_weight = workspace.save_measured(
            arcs, F.greatest(F.count("*"), F.lit(1))
        )
        levels, has_moved = [], True
        while has_moved:
            if levels:
                grouped_arcs = relabel(arcs, disable_broadcast(levels[-1])).groupBy(
                    "src", "dst"
                )
                arcs = workspace.save(
                    grouped_arcs.agg(F.sum("weight").alias("weight")), replacing=arcs
                )
            groups, has_moved = _run_local_moving(
                workspace, arcs, graph_weight, min_gain
            )
            levels.append(groups)
        degrees = levels[0].select("node", "degree")
        assignments = flatten_levels([disable_broadcast(level) for level in levels])
        return materialize(
            degrees.join(disable_broadcast(assignments), "node"), "communities"
        )


def _run_local_moving(
    workspace: Workspace, arcs: DataFrame, graph_weight: int, min_gain: float
) -> tuple[DataFrame, bool]:
    """Return one level's community assignments and whether any node changed community.

    Moving all nodes at once would make neighbours oscillate between communities, so each iteration
    moves a random fraction of them plus the node with the highest gain. If modularity does not
    improve, the iteration is rolled back and the fraction is halved. Eventually only the
    highest-gain move remains, which guarantees progress.
    """
    excess_weight = F.col("home_weight") - F.col("degree") * (
        F.col("volume") / graph_weight
    )
    metrics = F.struct(
        (F.sum(excess_weight) / graph_weight).alias("modularity"),
        (2 * total("gain") / graph_weight).alias("on_offer"),
        F.max_by(F.xxhash64("node"), F.struct("gain", "node")).alias("keenest"),
    )
    degrees = arcs.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    singletons = degrees.withColumn("group", F.col("node"))
    best, best_metrics = workspace.save_measured(
        _offers(arcs, singletons, graph_weight), metrics
    )
    move_fraction = _INITIAL_MOVE_FRACTION
    iteration = 0
    while best_metrics.on_offer >= min_gain:
        iteration += 1
        random_value = (
            F.shiftrightunsigned(F.xxhash64(F.lit(iteration), "node"), 11) / 2.0**53
        )
        is_selected = (random_value < move_fraction) | (
            F.xxhash64("node") == best_metrics.keenest
        )
        group = F.when((F.col("gain") > 0) & is_selected, F.col("target")).otherwise(
            F.col("group")
        )
        reassigned = best.select("node", "degree", group.alias("group"))
        trial, trial_metrics = workspace.save_measured(
            _offers(arcs, reassigned, graph_weight), metrics
        )
        if trial_metrics.modularity > best_metrics.modularity:
            best, trial, best_metrics, move_fraction = (
                trial,
                best,
                trial_metrics,
                min(_MAX_MOVE_FRACTION, move_fraction * 1.25),
            )
        else:
            move_fraction /= 2
        workspace.discard(trial)
    return best, iteration > 0


def _offers(arcs: DataFrame, groups: DataFrame, graph_weight: int) -> DataFrame:
    """Compute each node's edge weight within its `group`, best alternative `target` and `gain`.

    Broadcast joins are disabled because every table here grows with the graph and would be
    collected again on each iteration.
    """
    volumes = disable_broadcast(
        groups.groupBy("group").agg(F.sum("degree").alias("volume"))
    )
    members = join_summary(groups, volumes, ["group"]).select(
        "node", "degree", "group", "volume"
    )
    neighbours = members.drop("degree").toDF("dst", "target", "target_volume")
    # Self-loops contribute no weight, but keeping them guarantees a row for every node. This allows
    # an inner join below, where Spark can split partitions skewed by high-degree nodes.
    non_loop_weight = F.when(F.col("src") != F.col("dst"), F.col("weight"))
    community_weights = (
        arcs.join(disable_broadcast(neighbours), "dst")
        .groupBy(F.col("src").alias("node"), "target", "target_volume")
        .agg(total(non_loop_weight).alias("weight"))
    )

    def excess_weight(weight: Column, volume: Column) -> Column:
        """Return the node-to-community edge weight minus the weight expected by chance."""
        return weight - F.col("degree") * (volume / graph_weight)

    is_current_group = F.col("target") == F.col("group")
    candidate = F.struct(
        excess_weight(F.col("weight"), F.col("target_volume")).alias("surplus"),
        "target",
    )
    best_moves = (
        members.join(disable_broadcast(community_weights), "node")
        .groupBy(*members.columns)
        .agg(
            total(F.when(is_current_group, F.col("weight"))).alias("home_weight"),
            F.max(F.when(~is_current_group, candidate)).alias("best"),
        )
    )
    current_excess = excess_weight(
        F.col("home_weight"), F.col("volume") - F.col("degree")
    )
    gain = F.greatest(F.col("best.surplus") - current_excess, F.lit(0.0))
    return best_moves.select(
        *members.columns, "home_weight", "best.target", gain.alias("gain")
    )
