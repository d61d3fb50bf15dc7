"""Hamming distance self-join of 64-bit fingerprints, using a hierarchical index in Gray code order.

Based on Tang, Yu, Aref, Malluhi and Ouzzani, "Efficient processing of Hamming-distance-based similarity-search queries
over MapReduce", 2015. Fingerprints that are close in Gray code order share their high bits. Each index node covers a
range of consecutive fingerprints: `mask` marks the bits they all agree on, and `pattern` holds those bits' values. A
child's mask is a superset of its parent's, so the distance between two nodes can only grow during descent. Once it
exceeds the maximum distance, all pairs of their descendants are pruned.

Spark joins traverse the levels above the bounded-size blocks, and a task traverses each remaining block pair locally.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    col,
    collect_list,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
)

from kerbline.llm.arrays import label_components
from kerbline.operators.numbering import add_row_numbers
from kerbline.operators.staging import materialize
from kerbline.session import get_shuffle_partitions

_MIN_BLOCK, _MAX_BLOCK = 1 << 12, 1 << 20
_UPPER_FANOUT = 16

# (masks, patterns) for the nodes in one index level.
Level = tuple[np.ndarray, np.ndarray]


def gray_rank(code: Column) -> Column:
    """Return the rank of a 64-bit code in the reflected Gray code sequence, starting from the minimum signed long."""
    rank = reduce(
        lambda acc, shift: acc.bitwiseXOR(shiftrightunsigned(acc, shift)),
        (1, 2, 4, 8, 16, 32),
        code,
    )
    return rank.bitwiseXOR(lit(-(1 << 63)))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int | None = None
) -> DataFrame:
    """Return edges (`a`, `b`) that span the connected components of `fingerprint` values within `max_distance` bits.

    `block_size` defaults to one block per core, clamped to fixed limits. It does not affect the components.
    """
    spark = fingerprints.sparkSession
    distinct = fingerprints.select("fingerprint").distinct()
    ranked = materialize(distinct.withColumn("rank", gray_rank(col("fingerprint"))))
    count = ranked.count()
    block_size = block_size or min(
        max(count // spark.sparkContext.defaultParallelism + 1, _MIN_BLOCK), _MAX_BLOCK
    )
    leaves = add_row_numbers(ranked, ["rank"], "node", start=0).selectExpr(
        "node", "-1L AS mask", "fingerprint AS pattern"
    )
    members = sort_array(collect_list(struct("node", "pattern")))["pattern"].alias(
        "members"
    )
    blocks = materialize(_build_parent_level(leaves, block_size, members))

    pairs = _find_candidate_block_pairs(
        blocks.drop("members"), math.ceil(count / block_size), max_distance
    )
    pair_blocks = pairs.selectExpr(
        "a", "b", "explode(array_distinct(array(a, b))) AS node"
    ).join(blocks, "node")

    def compute_spanning_forest(block_pair: pa.Table) -> pa.Table:
        block_members = [
            block.values.to_numpy() for block in block_pair.sort_by("node")["members"]
        ]
        nodes = np.concatenate(block_members)
        roots = nodes[
            label_components(len(nodes), _find_block_edges(block_members, max_distance))
        ]
        return pa.table({"a": roots, "b": nodes}).filter(roots != nodes)

    repartitioned = pair_blocks.select("a", "b", "node", "members").repartition(
        get_shuffle_partitions(spark), "a", "b"
    )
    return repartitioned.groupBy("a", "b").applyInArrow(
        compute_spanning_forest, "a long, b long"
    )


def _build_parent_level(
    nodes: DataFrame, fanout: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate every `fanout` consecutive nodes into a parent node that holds their common bits."""
    common_mask = expr("bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))")
    grouped = nodes.groupBy(expr(f"node DIV {fanout} AS parent"))
    parents = grouped.agg(
        common_mask.alias("mask"), bit_and("pattern").alias("pattern"), *extra_aggs
    )
    return parents.withColumnRenamed("parent", "node")


def _find_candidate_block_pairs(
    blocks: DataFrame, num_nodes: int, max_distance: int
) -> DataFrame:
    """Return the block pairs `a <= b` that are not pruned by the upper index levels."""
    levels = [blocks]
    while num_nodes > 1:
        levels.append(_build_parent_level(levels[-1], _UPPER_FANOUT))
        num_nodes = math.ceil(num_nodes / _UPPER_FANOUT)
    pairs = levels.pop().selectExpr("node AS a", "node AS b")
    for nodes in reversed(levels):
        for side in ("a", "b"):
            children = nodes.selectExpr(
                f"node DIV {_UPPER_FANOUT} AS {side}", f"struct(*) AS of_{side}"
            )
            pairs = pairs.join(children, side)
        min_distance_expr = (
            "bit_count((of_a.pattern ^ of_b.pattern) & of_a.mask & of_b.mask)"
        )
        candidates = pairs.filter(
            f"of_a.node <= of_b.node AND {min_distance_expr} <= {max_distance}"
        )
        pairs = candidates.selectExpr("of_a.node AS a", "of_b.node AS b")
    return pairs


def _find_block_edges(
    blocks: list[np.ndarray], max_distance: int, batch_size: int = 1 << 13
) -> Iterator[np.ndarray]:
    """Yield the edges within one block or between two blocks, as indices into the concatenated blocks.

    The traversal is depth-first, `batch_size` node pairs at a time, so memory does not grow with the number of pairs.
    """
    is_self_join = len(blocks) == 1
    depth = max(map(len, blocks)).bit_length()
    trees = [_build_binary_levels(block.view(np.uint64), depth) for block in blocks]
    stack = [(depth, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        if not level:
            yield np.stack([a, b if is_self_join else b + len(blocks[0])])
            continue
        level -= 1
        masks_a, patterns_a = (
            bits.take(a, axis=1)[:, None] for bits in trees[0][level]
        )
        masks_b, patterns_b = (bits.take(b, axis=1)[None] for bits in trees[-1][level])
        candidate_idx = np.flatnonzero(
            np.bitwise_count((patterns_a ^ patterns_b) & masks_a & masks_b)
            <= max_distance
        )
        child_bits = candidate_idx // len(a)
        pair_idx = candidate_idx - child_bits * len(a)
        a, b = 2 * a[pair_idx] + (child_bits >> 1), 2 * b[pair_idx] + (child_bits & 1)
        is_valid = (a << level < len(blocks[0])) & (b << level < len(blocks[-1]))
        if is_self_join:
            is_valid &= a <= b
        a, b = a[is_valid], b[is_valid]
        stack += [
            (level, a[start : start + batch_size], b[start : start + batch_size])
            for start in range(0, len(a), batch_size)
        ]


def _build_binary_levels(patterns: np.ndarray, depth: int) -> list[Level]:
    """Build a block's binary tree levels bottom-up, each with left children in row 0 and right children in row 1."""
    masks = ~np.zeros_like(patterns)
    levels = []
    for _ in range(depth):
        padded = (
            np.pad(bits, (0, len(bits) % 2), "edge") for bits in (masks, patterns)
        )
        masks, patterns = (bits.reshape(-1, 2).T.copy() for bits in padded)
        levels.append((masks, patterns))
        masks, patterns = (
            masks[0] & masks[1] & ~(patterns[0] ^ patterns[1]),
            patterns[0],
        )
    return levels
