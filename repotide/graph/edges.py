"""Edge utilities shared by the graph algorithms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotide.sources.scratch import Workspace


class Adjacency:
    """Edges partitioned by `src` and cached, so each iteration shuffles only per-node values.

    To avoid skew, nodes with more edges than the average partition are salted across partitions.
    """

    def __init__(self, workspace: Workspace, edges: DataFrame):
        self.edges, edge_count = workspace.save_measured(edges, F.count("*"))
        num_partitions = len(self.edges.inputFiles())
        is_hot_key = F.col("count") > edge_count / num_partitions
        # Safe to collect: there are fewer hot keys than partitions.
        hot_keys = [
            row.src
            for row in self.edges.groupBy("src").count().filter(is_hot_key).collect()
        ]
        self._lanes = F.when(F.col("src").isin(hot_keys), num_partitions).otherwise(1)
        salted_edges = self.edges.withColumn("lane", F.pmod(F.hash("dst"), self._lanes))
        self._cached = workspace.cache(
            salted_edges.repartition(
                num_partitions, "src", "lane"
            ).sortWithinPartitions("src", "lane")
        )

    def carrying(self, node_values: DataFrame) -> DataFrame:
        """Left join the edges to `node_values`, matching `src` to `node`."""
        salted_values = node_values.withColumnRenamed("node", "src").withColumn(
            "lane", F.explode(F.sequence(F.lit(0), self._lanes - 1))
        )
        return self._cached.join(salted_values, ["src", "lane"], "left")


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges with the smaller node as `src`, dropping self-loops."""
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def to_bidirectional(edges: DataFrame) -> DataFrame:
    """Expand each edge into two directed edges, one in each direction."""
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(F.struct("src", "dst"), reversed_edge)))


def relabel(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge using the `node` to `group` mapping in `groups`."""
    for endpoint in ("src", "dst"):
        labels = groups.select(F.col("node").alias(endpoint), "group")
        edges = (
            edges.join(labels, endpoint)
            .drop(endpoint)
            .withColumnRenamed("group", endpoint)
        )
    return edges


def flatten_levels(levels: Sequence[DataFrame]) -> DataFrame:
    """Map each first-level `node` to its final `group` by composing the per-level assignments."""
    assignments = levels[-1].select("node", "group")
    for level in reversed(levels[:-1]):
        assignments = level.join(
            assignments.toDF("group", "final"), "group", "left"
        ).select("node", F.coalesce("final", "group").alias("group"))
    return assignments
