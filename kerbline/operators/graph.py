"""Connected components and multi-source shortest paths for graphs of any size and diameter.

Propagating labels one hop per Spark job would take as many jobs as the graph's diameter.
Both operators instead partition the graph into blocks of bounded size, solve each block within a
task, and use Spark to merge results across blocks. Nodes are 64-bit ids.

The functions that run on executors are closures, so executors do not need this package installed.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from kerbline.functions import ColumnOrName
from kerbline.operators.joins import skew_join
from kerbline.operators.numbering import add_group_row_numbers
from kerbline.operators.staging import materialize

# Target maximum edges or memberships per task, and the minimum that justifies a separate task.
EDGES_PER_BLOCK = 1_000_000
MEMBERS_PER_BLOCK = 200_000
_SMALL_BLOCK_SIZE = 2_000


def connected_components(
    edges_df: DataFrame,
    locality_cols: Sequence[ColumnOrName] = (),
    block_edges: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component` (minimum node id) and its `size`.

    Each iteration contracts every block's local components to single nodes and links those that
    share a node. The first iteration range-partitions by `locality_cols`, which should sort neighbours
    close together so that little work remains. Later iterations partition each edge by its endpoint
    with the higher hash and represent each local component by its node with the lowest hash, which
    eliminates a constant fraction of the nodes in any graph
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    parallelism = edges_df.sparkSession.sparkContext.defaultParallelism
    levels: list[DataFrame] = []
    while True:
        edges_df = materialize(edges_df)
        edge_count = edges_df.count()
        if levels and not edge_count:
            break
        hashes = [
            xxhash64(lit(len(levels)), endpoint).alias(f"hash_{endpoint}")
            for endpoint in ("a", "b")
        ]
        num_blocks = max(math.ceil(edge_count / block_edges), 1)
        if levels:
            partition_cols = [greatest(*hashes), least(*hashes)]
        else:
            partition_cols = [*locality_cols, "a", "b"]
            num_blocks = max(
                num_blocks, min(parallelism, math.ceil(edge_count / _SMALL_BLOCK_SIZE))
            )
        partitioned_df = (
            edges_df.repartitionByRange(num_blocks, *partition_cols)
            if num_blocks > 1
            else edges_df.coalesce(1)
        )
        local_labels_df = _label_local_components(
            partitioned_df.select("a", "b", *hashes)
        )
        if num_blocks == 1:
            levels.append(local_labels_df)
            break
        local_labels_df = materialize(local_labels_df)
        levels.append(local_labels_df.groupBy("node").agg(F.min("part").alias("part")))
        # A node has at most one row per block, so this join has no hot key.
        label_pairs_df = local_labels_df.toDF("node", "a").join(
            levels[-1].toDF("node", "b"), "node"
        )
        edges_df = label_pairs_df.filter("a != b").select("a", "b").distinct()

    labels_df = levels.pop()
    for level_df in reversed(levels):
        merged_df = skew_join(
            level_df,
            labels_df.toDF("part", "merged"),
            ["part"],
            "left",
            left_id=["node"],
        )
        labels_df = merged_df.select("node", coalesce("merged", "part").alias("part"))
    labels_df = materialize(labels_df)
    components_df = labels_df.groupBy("part").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_join(labels_df, components_df, ["part"], left_id=["node"]).drop("part")


def _label_local_components(edges_df: DataFrame) -> DataFrame:
    """Within each partition, label every `node` with the lowest-hash node of its component, as `part`."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        # Hashing a single 64-bit id is collision-free, so the hash uniquely identifies the node.
        _, first_indices, endpoints = np.unique(
            np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        endpoints = endpoints.reshape(2, -1)
        parents = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            endpoints = parents[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "part": nodes[parents]})

    return edges_df.mapInArrow(label_partition, "node bigint, part bigint")


def find_nearest_sources(
    members_df: DataFrame,
    group_col: str,
    locality_cols: Sequence[ColumnOrName] = (),
    block_members: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return the nearest `source` and its distance in `hops` for each non-source `node` that can reach one.

    `members_df` has one row of `node`, `link` and `is_source` per node on a link. A link is a hyperedge:
    all its nodes are one hop apart, but the pairs are never enumerated. Ties go to the lowest source id.

    Paths must not cross `group_col` groups. A group of up to `block_members` rows is solved in one block and
    one pass. A larger group is split by `locality_cols`, and its blocks exchange results until convergence.
    """
    members_df = materialize(members_df)
    link_sources_df = (
        members_df.filter("is_source")
        .groupBy("link")
        .agg(F.min("node").alias("source"))
    )
    non_sources_df = skew_join(
        members_df.filter("NOT is_source"),
        link_sources_df,
        ["link"],
        "left",
        left_id=["node"],
    )
    numbered_df = add_group_row_numbers(
        non_sources_df, [group_col], [*locality_cols, "link", "node"], "place"
    )
    chunk_start_sql = f"group_start + (place - 1) DIV {block_members} * {block_members}"
    distances_df = _propagate_within_blocks(
        numbered_df.selectExpr(
            f"({chunk_start_sql}) DIV {min(_SMALL_BLOCK_SIZE, block_members)} AS block",
            f"group_size > {block_members} AS is_cut",
            "node",
            "link",
            "IF(source IS NULL, NULL, 1) AS hops",
            "source",
        )
    )
    split_groups_df = distances_df.filter("is_cut")
    if not split_groups_df.isEmpty():
        while (
            not (updates_df := materialize(_propagate_across_blocks(split_groups_df)))
            .filter("improved")
            .isEmpty()
        ):
            split_groups_df = _propagate_within_blocks(
                updates_df.select(*split_groups_df.columns)
            )
    reached_df = (
        distances_df.filter("NOT is_cut")
        .unionByName(split_groups_df)
        .filter("source IS NOT NULL")
    )
    return (
        reached_df.groupBy("node")
        .agg(F.min(struct("hops", "source")).alias("best"))
        .select("node", "best.*")
    )


def _propagate_across_blocks(members_df: DataFrame) -> DataFrame:
    """Update each row with the nearest source found in any block for its node, or for its link plus one hop."""
    reached_df = members_df.filter("source IS NOT NULL")
    candidates_df = members_df
    for join_key, id_col, extra_hops in (("node", "link", 0), ("link", "node", 1)):
        nearest_df = reached_df.groupBy(join_key).agg(
            expr(f"min(struct(hops + {extra_hops} AS hops, source)) AS by_{join_key}")
        )
        candidates_df = skew_join(
            candidates_df,
            nearest_df,
            [join_key],
            "left",
            left_id=[id_col],
            keys_like=members_df,
        )
    return candidates_df.withColumn("best", least("by_node", "by_link")).selectExpr(
        "block",
        "is_cut",
        "node",
        "link",
        "best.*",
        "NOT (best.hops <=> hops AND best.source <=> source) AS improved",
    )


def _propagate_within_blocks(members_df: DataFrame) -> DataFrame:
    """Propagate the known sources within each block using multi-source Dijkstra."""

    def run_dijkstra(block: pa.Table) -> pa.Table:
        nodes, links, hops, sources = (
            block[name].to_pylist() for name in ("node", "link", "hops", "source")
        )
        links_by_node = defaultdict(list)
        nodes_by_link = defaultdict(list)
        for node, link in zip(nodes, links):
            links_by_node[node].append(link)
            nodes_by_link[link].append(node)
        heap = sorted(
            entry for entry in zip(hops, sources, nodes) if entry[0] is not None
        )
        nearest = {}
        while heap:
            distance, source, node = heapq.heappop(heap)
            if node not in nearest:
                nearest[node] = distance, source
                for link in links_by_node[node]:
                    for neighbour in nodes_by_link.pop(link, ()):
                        heapq.heappush(heap, (distance + 1, source, neighbour))
        hops, sources = zip(*(nearest.get(node, (None, None)) for node in nodes))
        block = block.drop_columns(["hops", "source"])
        return block.append_column("hops", pa.array(hops, pa.int32())).append_column(
            "source", pa.array(sources, pa.int64())
        )

    schema = "block bigint, is_cut boolean, node bigint, link bigint, hops int, source bigint"
    return materialize(members_df.groupBy("block").applyInArrow(run_dijkstra, schema))
