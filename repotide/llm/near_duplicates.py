"""Group near-duplicate documents using a chosen-path similarity join on word shingles.

1. Identical shingle sets are deduplicated.
2. The sets descend the `chosen_paths` trees, a few levels per pass, until their nodes are small.
3. Similar sets collide in many trees, so nodes with the same minimum set id are merged into one
   candidate *pool*.
4. Each pool is compared exhaustively using the full sets. Only edges that span its groups are kept.

A large node is split further as long as that separates its sets, as with pages that share only a
template. Otherwise it is treated as a cluster of near-duplicates (a *family*) and compared in tiles
of bounded size, skipping pairs that are already known to be connected.
"""

import functools
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from repotide.graph.components import connected_components
from repotide.llm import chosen_paths
from repotide.llm.columns import (
    make_arrow_udf,
    row_key,
    unique_column_name,
    text_or_empty,
)
from repotide.llm.shingles import cluster_similar_sets, shingle_set
from repotide.llm.tables import written_steps
from repotide.operators.combine import union_by_name
from repotide.sources.scratch import Workspace, materialize

_PROBES_PER_NODE = 12
_SHINGLES_PER_SLOT = 4096


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    node_rows: int = 128,
    max_depth: int = 40,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept`, `key` and `keeper` for each input row.

    Two documents are connected if the Jaccard similarity of their shingle sets (`shingle_words`
    words per shingle) is at least `threshold`. `component_id` is the smallest id in the connected
    component, and `kept` is true if it equals the row's id. `keeper` is the `columns.row_key` of the
    document with that id.

    Every edge is verified against the full sets of 64-bit shingle hashes. A pair exactly at the
    threshold is compared with probability at least `recall`, and more similar pairs almost always.
    `node_rows` and `max_depth` are performance settings only: no node or group is ever truncated.

    A text with no words matches nothing. Duplicate rows get identical results, and rows that share
    only an id are evaluated on their own text. `component_id` is null only if the group has no
    non-null id.
    """
    if not (
        0 < threshold <= 1
        and 0 < recall < 1
        and min(shingle_words, node_rows, max_depth) > 0
    ):
        raise ValueError(
            "threshold and recall must be shares, and the other settings positive"
        )
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    with written_steps(docs.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.save(_compute_sketches(texts, shingle_words))
        sets = workspace.save(_deduplicate_sets(sketches))
        pools = _build_candidate_pools(
            workspace, sets, threshold, recall, node_rows, max_depth
        )
        members = workspace.save(_with_texts(pools, sets, texts)).withColumn(
            "pool", F.explode("pools")
        )
        compare = functools.partial(_compare_tiles, shingle_words, threshold)
        edges = _find_spanning_edges(workspace, members, node_rows, compare)
        return materialize(_assign_groups(sketches, sets, edges), "near-duplicates")


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, also removing exact duplicate rows."""
    key_col = unique_column_name(docs, "key")
    canonical_keys = (
        near_duplicate_groups(docs, **options)
        .select(F.col("keeper").alias(key_col))
        .distinct()
    )
    distinct_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct_docs.join(canonical_keys, key_col, "semi").drop(key_col)


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_sketch(data: bytes) -> tuple:
        shingles = shingle_set(data, shingle_words)
        if not len(shingles):
            return 0, None, None
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            chosen_paths.minhash_signature(shingles),
        )

    sketch_udf = make_arrow_udf(
        compute_sketch, "struct<n_shingles: long, digest: binary, signature: binary>"
    )
    return texts.select("key", sketch_udf("data").alias("sketch")).select(
        "key", "sketch.*"
    )


def _smallest_key() -> Column:
    return F.coalesce(
        F.min(F.when(F.col("key.doc_id").isNotNull(), F.col("key"))), F.min("key")
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its smallest document `key`.

    `set_id` is nondeterministic until the result is materialized.
    """
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(_smallest_key().alias("key"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _build_candidate_pools(
    workspace: Workspace,
    sets: DataFrame,
    threshold: float,
    recall: float,
    node_rows: int,
    max_depth: int,
) -> DataFrame:
    """Return `pool` and `set_id` for each member of every leaf node with multiple members."""
    roots = F.lit(chosen_paths.choose_tree_roots(threshold, max_depth, recall))
    frontier = sets.withColumn("nodes", roots)
    leaves = []
    clusters = []
    for depth in range(0, max_depth, chosen_paths.LEVELS_PER_PASS):
        levels = range(depth, min(depth + chosen_paths.LEVELS_PER_PASS, max_depth))
        descend = functools.partial(
            chosen_paths.descend, levels=levels, threshold=threshold
        )
        descendants = make_arrow_udf(descend, "array<long>")("signature", "nodes")
        assignments = workspace.save(
            frontier.select("set_id", F.explode(descendants).alias("node"))
        )
        nodes = (
            assignments.groupBy("node")
            .agg(F.min("set_id").alias("pool"), F.count("*").alias("size"))
            .filter("size > 1")
            .select("node", "pool", (F.col("size") > node_rows).alias("large"))
        )
        members, any_large = workspace.save_measured(
            assignments.join(nodes.hint("rebalance"), "node"),
            F.bool_or("large"),
            replacing=assignments,
        )
        leaves.append(members.filter("NOT large").select("pool", "set_id"))
        if not any_large:
            break
        pending = members.filter("large")
        if levels.stop >= chosen_paths.UNFORKED_LEVELS:
            nodes_to_split = _find_nodes_to_split(pending, sets, threshold)
            nodes_to_split, num_to_split = workspace.save_measured(
                nodes_to_split, F.count("*")
            )
            clusters.append(pending.join(nodes_to_split, "node", "anti"))
            if not num_to_split:
                break
            pending = pending.join(nodes_to_split, "node", "semi")
        next_nodes = pending.groupBy("set_id").agg(
            F.collect_list("node").alias("nodes")
        )
        frontier = next_nodes.join(sets, "set_id")
    else:
        clusters.append(pending)
    if clusters:
        leaves.append(
            _merge_overlapping_pools(
                workspace.save(
                    union_by_name(*clusters).select("pool", "set_id").distinct()
                )
            )
        )
    return union_by_name(*leaves)


def _find_nodes_to_split(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return each `node` estimated to be cheaper to split than to compare exhaustively.

    A wrong estimate affects only run time, not correctness.
    """
    probes = (
        F.min_by("set_id", F.xxhash64("node", "set_id", F.lit(seed)))
        for seed in range(_PROBES_PER_NODE)
    )
    should_split = functools.partial(chosen_paths.worth_forking, threshold=threshold)
    return (
        members.groupBy("node")
        .agg(F.array_distinct(F.array(*probes)).alias("probes"))
        .select("node", F.explode("probes").alias("set_id"))
        .join(sets, "set_id")
        .groupBy("node")
        .agg(F.collect_list("signature").alias("signatures"))
        .filter(make_arrow_udf(should_split, "boolean")("signatures"))
        .select("node")
    )


def _merge_overlapping_pools(members: DataFrame) -> DataFrame:
    """Merge large pools that overlap, since they are samples of the same near-duplicate cluster."""
    pools_by_set = members.groupBy("set_id").agg(F.collect_set("pool").alias("pools"))
    pool_mapping = (
        pools_by_set.select(
            F.explode("pools").alias("pool"), F.array_min("pools").alias("lowest")
        )
        .groupBy("pool")
        .agg(F.min("lowest").alias("family"))
    )
    return members.join(pool_mapping.hint("rebalance"), "pool").select(
        F.col("family").alias("pool"), "set_id"
    )


def _with_texts(pools: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each candidate set's `pools`, a representative text, and its size in block `slots`."""
    slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)
    return (
        pools.groupBy("set_id")
        .agg(F.collect_set("pool").alias("pools"))
        .join(sets, "set_id")
        .join(texts.dropDuplicates(["key"]), "key")
        .select("set_id", "pools", slots.alias("slots"), "data")
    )


def _find_spanning_edges(
    workspace: Workspace,
    members: DataFrame,
    block_slots: int,
    compare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return edges (`src`, `dst`) that connect all similar sets within each pool.

    The first pass compares every block together with its pool's first block. This fully resolves
    pools of one or two blocks and connects most of a larger pool. The second pass compares the sets
    outside the pool's largest group against all others.
    """

    def count_blocks(slots: Column) -> Column:
        return F.ceil(F.sum(slots) / block_slots)

    def hash_to_block(num_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), F.col(num_blocks_col))

    pool_sizes = members.groupBy("pool").agg(
        count_blocks(F.col("slots")).alias("blocks")
    )
    large_pools, num_large_pools = workspace.save_measured(
        pool_sizes.filter("blocks > 2"), F.count("*")
    )
    with_blocks = members.join(large_pools, "pool", "left").fillna({"blocks": 2})
    with_blocks = with_blocks.withColumns(
        {"block": hash_to_block("blocks"), "leading": F.lit(1)}
    )
    edges = workspace.save(compare(with_blocks))
    if not num_large_pools:
        return edges.select("src", "dst")

    group_sizes = edges.join(large_pools, "pool", "semi").groupBy("pool", "dst").count()
    largest_groups = group_sizes.groupBy("pool").agg(
        F.max(F.struct("count", "dst"))["dst"].alias("dst")
    )
    connected_members = edges.join(
        workspace.save(largest_groups), ["pool", "dst"], "semi"
    ).select("pool", F.col("src").alias("set_id"), F.lit(1).alias("inside"))
    flagged_members = workspace.save(
        members.join(large_pools, "pool", "semi")
        .join(connected_members.distinct(), ["pool", "set_id"], "left")
        .fillna({"inside": 0})
        .drop("pools")
    )
    block_counts = flagged_members.groupBy("pool").agg(
        count_blocks(F.col("slots") * (1 - F.col("inside"))).alias("leading"),
        count_blocks(F.col("slots") * F.col("inside")).alias("trailing"),
    )
    block = F.when(F.col("inside") == 0, hash_to_block("leading")).otherwise(
        F.col("leading") + hash_to_block("trailing")
    )
    with_blocks = flagged_members.join(
        workspace.save(block_counts.filter(F.col("leading") > 0)), "pool"
    ).withColumns(
        {
            "block": block,
            "blocks": F.greatest(F.col("leading") + F.col("trailing"), F.lit(2)),
        }
    )
    return edges.union(workspace.save(compare(with_blocks))).select("src", "dst")


def _compare_tiles(
    shingle_words: int, threshold: float, members: DataFrame
) -> DataFrame:
    """Pair each of a pool's `leading` blocks with every other block and cluster each pair (tile).

    Emits an edge from every set (`src`) to the first set (`dst`) of its group within the tile.
    """
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)

    def find_edges(tile: list[dict]) -> list[tuple[int, int]]:
        tile.sort(key=lambda member: (member["block"], member["set_id"]))
        sets = [shingle_set(member["data"], shingle_words) for member in tile]
        roots = cluster_similar_sets(sets, exact_threshold)
        return [
            (member["set_id"], tile[root]["set_id"])
            for member, root in zip(tile, roots)
        ]

    block = F.col("block")
    num_leading = F.col("leading")
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(block < num_leading, F.col("blocks")).otherwise(num_leading) - 1,
    )
    return (
        members.withColumn("partner", F.explode(F.array_remove(paired_blocks, block)))
        .groupBy("pool", F.least("block", "partner"), F.greatest("block", "partner"))
        .agg(F.collect_list(F.struct("block", "set_id", "data")).alias("tile"))
        .select(
            "pool",
            F.inline(
                make_arrow_udf(find_edges, "array<struct<src: long, dst: long>>")(
                    "tile"
                )
            ),
        )
    )


def _assign_groups(sketches: DataFrame, sets: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    labelled_sets = sets.join(components, "set_id", "left").select(
        "digest", "key", F.coalesce("component", "set_id").alias("component")
    )
    canonical_keys = labelled_sets.groupBy("component").agg(
        _smallest_key().alias("keeper")
    )
    keys_by_digest = labelled_sets.join(
        canonical_keys.hint("rebalance"), "component"
    ).select("digest", "keeper")
    return (
        sketches.join(keys_by_digest, "digest", "left")
        .withColumn("keeper", F.coalesce("keeper", "key"))
        .select(
            "key.doc_id",
            "n_shingles",
            F.col("keeper.doc_id").alias("component_id"),
            F.col("key.doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
            "key",
            "keeper",
        )
    )
