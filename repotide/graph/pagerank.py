"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.functions.arithmetic import total
from repotide.graph.edges import Adjacency
from repotide.operators.combine import sum_by_keys
from repotide.sources.scratch import Workspace, materialize


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its `in_weight` and `score` after `iterations` synchronous updates.

    A node distributes its score over its outgoing edges by `weight`; dangling nodes distribute it
    over all nodes. Each score is the node's inflow plus a uniform base score. Since scores sum to
    1, the base score is derived from the total inflow, which is computed while writing the inflows.
    """
    with Workspace(edges.sparkSession, "pagerank") as workspace:
        edges = workspace.save(edges.select("src", "dst", "weight"))
        nodes, node_count = workspace.save_measured(
            sum_by_keys(
                ["node"],
                edges.select("src", "weight").toDF("node", "out_weight"),
                edges.select("dst", "weight").toDF("node", "in_weight"),
            ),
            F.greatest(F.count("*"), F.lit(1)),
        )
        transition_prob = damping * F.col("weight") / F.col("out_weight")
        outgoing = edges.join(nodes.withColumnRenamed("node", "src"), "src")
        graph = Adjacency(
            workspace, outgoing.select("src", "dst", transition_prob.alias("share"))
        )

        inflows, score = nodes.select("node"), F.lit(1 / node_count)
        for _ in range(iterations):
            incoming = graph.carrying(inflows).groupBy(F.col("dst").alias("node"))
            inflows, total_inflow = workspace.save_measured(
                incoming.agg(F.sum(score * F.col("share")).alias("inflow")),
                total("inflow"),
                replacing=inflows,
            )
            score = F.coalesce("inflow", F.lit(0.0)) + (1 - total_inflow) / node_count
        scores = nodes.join(inflows, "node", "left").withColumn("score", score)
        return materialize(scores.select("node", "score", "in_weight"), "pagerank")
