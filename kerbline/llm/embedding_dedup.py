"""Embedding deduplication using random-hyperplane LSH (Charikar, "Similarity estimation techniques", 2002).

Each of several hash tables keys a vector by the signs of its random projections. Vectors that share a bucket are
compared by exact cosine similarity, and the resulting links are grouped into connected components.

Candidate pairs are never materialized as rows. Exact duplicates are collapsed first, large buckets are split into
tiles of bounded size, and a tile emits only each member's link count and one spanning forest edge.

Dense clusters of near-duplicates also skip pairwise comparison. Vectors within half the threshold angle of a leader
form a ball. By the triangle inequality every pair in a ball is linked, so one exact cosine per vector is enough.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    lit,
    size,
    struct,
    zeroifnull,
)

from kerbline.llm.arrays import (
    chunk_slices,
    hash_combine,
    label_components,
    run_start_indices,
)
from kerbline.llm.frames import column, deduplicate_by_id, join_results
from kerbline.operators.graph import connected_components
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import materialize, repartition_if_small, stores_result

_MIN_EXTRA_BITS = 3
_CHUNK_ROWS = 128
# Minimum bucket size for leader clustering into balls. Pairwise comparison is cheaper for smaller buckets.
_DENSE_BUCKET_ROWS = 16
# Well above floating-point error, so the computed cosine of a pair in a ball never falls below the threshold.
_BALL_MARGIN = 1e-9


def dedup_embeddings(
    df: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    seed: int = 1,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates by linking vectors whose double-precision cosine similarity is at least `threshold`.

    Adds `n_links` (number of other vectors linked directly), `component_id` (lowest id in the connected component)
    and `kept` (whether that is the row's own id). Pairs below the threshold are never linked. A pair exactly at the
    threshold is missed with probability `miss_rate` regardless of input size, and more similar pairs far less often.

    Only vectors with the same dimension and the same non-null `group_col` are compared. Null, empty and zero vectors,
    and those with a null or non-finite element, are never linked. Identical vectors are linked. Empty input yields no
    rows. See `kerbline.llm.frames` for handling of null or duplicate ids and column name conflicts.
    """
    if not 0 < threshold < 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    df = deduplicate_by_id(df, id_col)
    vectors = df.select(
        column(id_col).cast("bigint").alias("id"),
        (column(group_col) if group_col else lit(0)).alias("label"),
        column(vector_col).alias("vector"),
    )
    results = _cluster_vectors(vectors, threshold, miss_rate, seed, block_rows)
    row_id = column(id_col).cast("bigint")
    clustered = join_results(df, id_col, results, n_links=lit(0), component_id=row_id)
    return clustered.withColumn("kept", row_id == col("component_id"))


class HyperplaneLSH:
    """LSH with `bits` hyperplanes per table and enough tables to miss a pair at `threshold` at most at `miss_rate`."""

    def __init__(
        self, bits: int, threshold: float, miss_rate: float, seed: int
    ) -> None:
        bit_collision_prob = 1 - math.acos(threshold) / math.pi
        self.bits, self.seed = bits, seed
        self.tables = math.ceil(
            math.log(miss_rate) / math.log1p(-(bit_collision_prob**bits))
        )
        self._normals = np.empty((0, self.tables * bits))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's hash key in each table. Vector elements must be between -1 and 1.

        Vectors and normals are quantized to integers, so dot products are exact and keys are identical across tasks.
        """
        dim = vectors.shape[1]
        if len(self._normals) < dim:
            normals = np.random.default_rng(self.seed).standard_normal(
                (dim, self.tables * self.bits)
            )
            self._normals = np.rint(normals * 2**10)
        sign_bits = np.rint(vectors * 2**20) @ self._normals[:dim] > 0
        return sign_bits.reshape(len(vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )


@stores_result
def _cluster_vectors(
    vectors: DataFrame, threshold: float, miss_rate: float, seed: int, block_rows: int
) -> DataFrame:
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    valid_vectors = vectors.filter(
        f"id IS NOT NULL AND label IS NOT NULL AND {is_valid}"
    ).selectExpr("id", "xxhash64(label, size(vector)) AS space", "vector")
    distinct = materialize(
        valid_vectors.groupBy("space", "vector").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    hasher = HyperplaneLSH(_choose_num_hash_bits(distinct), threshold, miss_rate, seed)

    members = _find_candidate_buckets(distinct, hasher)
    balls = _assign_leader_balls(members, distinct, threshold)
    compare_fn = partial(_compare_tiles, hasher=hasher, threshold=threshold)
    edges = _tiles(members, distinct, balls, block_rows).mapInArrow(
        compare_fn, "id bigint, root bigint, links bigint"
    )
    edges = edges.unionByName(balls.withColumnRenamed("ball", "root"))
    edges = materialize(edges.groupBy("id", "root").agg(F.sum("links").alias("links")))
    components = connected_components(
        edges.filter("id != root").selectExpr("root AS a", "id AS b")
    )
    labeled = (
        distinct.join(
            edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components.selectExpr("node AS id", "component"), "id", "left")
        .selectExpr(
            *_vector_join_key_exprs(),
            "copies - 1 + zeroifnull(links) AS n_links",
            "coalesce(component, id) AS component_id",
        )
    )
    join_keys = ["space", "digest", "second_digest"]
    return skew_join(
        valid_vectors.selectExpr("id", *_vector_join_key_exprs()),
        materialize(labeled),
        join_keys,
        left_id=["id"],
    ).drop(*join_keys)


def _choose_num_hash_bits(distinct: DataFrame) -> int:
    """Return enough bits to index the largest group, plus extra bits so that most buckets hold a single vector.

    Each extra bit adds a few hash tables of ids but halves the vectors shuffled due to random collisions, so
    higher-dimensional vectors get more extra bits. The miss rate is unaffected.
    """
    group_stats = distinct.groupBy("space").agg(
        count("*").alias("rows"), F.max(size("vector")).alias("width")
    )
    num_rows, dim = group_stats.agg(F.max(struct("rows", "width"))).first()[0] or (1, 1)
    return num_rows.bit_length() + max((dim // 4).bit_length(), _MIN_EXTRA_BITS)


def _vector_join_key_exprs() -> list[str]:
    """Return SQL expressions for a vector's hashed join key. Adding zero normalizes -0.0 to 0.0, as `groupBy` does."""
    vector_expr = "transform(vector, x -> x + 0)"
    return [
        "space",
        f"xxhash64({vector_expr}) AS digest",
        f"xxhash64(1, {vector_expr}) AS second_digest",
    ]


@stores_result
def _find_candidate_buckets(distinct: DataFrame, hasher: HyperplaneLSH) -> DataFrame:
    """Return the `id` and `table` of each member of a shared `bucket`, with its `size` and `leader` (lowest id).

    Only ids are shuffled to find buckets with multiple members. Vectors are joined in later, for those buckets only.
    """
    assign_fn = partial(_assign_buckets, hasher=hasher)
    members = materialize(
        repartition_if_small(distinct, "id").mapInArrow(
            assign_fn, "id long, table long, bucket long"
        )
    )
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("id").alias("leader")
    )
    return skew_join(
        members, materialize(buckets.filter("size > 1")), ["bucket"], left_id=["id"]
    )


@stores_result
def _assign_leader_balls(
    members: DataFrame, distinct: DataFrame, threshold: float
) -> DataFrame:
    """Assign each `id` near a dense bucket's leader to the lowest such leader's `ball` and count its `links` there."""
    candidates = materialize(
        members.filter(col("size") >= _DENSE_BUCKET_ROWS)
        .select("id", "leader")
        .distinct()
    )
    leaders = distinct.selectExpr("id AS leader", "space", "vector AS centre")
    leaders = materialize(
        leaders.join(candidates.select("leader").distinct(), "leader")
    )
    pairs = skew_join(
        candidates.join(distinct, "id"), leaders, ["leader", "space"], left_id=["id"]
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2)
    within_radius = pairs.filter(
        arrow_udf(_cosine_similarities, "double")("vector", "centre")
        >= half_angle_cosine + _BALL_MARGIN
    )
    assignments = materialize(
        within_radius.groupBy("id", "copies").agg(F.min("leader").alias("ball"))
    )
    ball_sizes = materialize(
        assignments.groupBy("ball").agg(F.sum("copies").alias("size"))
    )
    return skew_join(assignments, ball_sizes, ["ball"], left_id=["id"]).selectExpr(
        "id", "ball", "size - copies AS links"
    )


def _tiles(
    members: DataFrame, distinct: DataFrame, balls: DataFrame, block_rows: int
) -> DataFrame:
    """Partition and sort bucket members by `tile`: a pair of blocks from one bucket, distinguished by `side`.

    A bucket's `core` (its largest ball) gets separate blocks, which are paired with outer blocks but not each other.
    """
    ball_counts = members.join(balls, "id").groupBy("bucket", "ball").count()
    cores = materialize(
        ball_counts.groupBy("bucket").agg(F.max(struct("count", "ball")).alias("core"))
    )
    return (
        skew_join(members, cores, ["bucket"], "left", left_id=["id"])
        .withColumn("core_blocks", ceil(zeroifnull("core.count") / block_rows))
        .withColumn(
            "outer_blocks", ceil((col("size") - zeroifnull("core.count")) / block_rows)
        )
        .filter("outer_blocks > 0")
        .join(distinct.join(balls, "id", "left"), "id")
        .selectExpr(
            "*",
            "IF(ball = core.ball, outer_blocks + pmod(hash(id), core_blocks), pmod(hash(id), outer_blocks)) AS own",
            "explode(sequence(0L, outer_blocks + IF(ball = core.ball, 0, core_blocks) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "int(sign(own - other)) AS side",
            "coalesce(ball, id) AS ball",
            *("table", "id", "copies", "vector"),
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )


def _assign_buckets(
    batches: Iterable[pa.RecordBatch], hasher: HyperplaneLSH
) -> Iterator[pa.RecordBatch]:
    table_ids = np.arange(hasher.tables)
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(len(batch), 8 * _CHUNK_ROWS)
    ):
        namespaces = hash_combine(
            chunk["space"].to_numpy().view(np.uint64)[:, None],
            table_ids.view(np.uint64),
        )
        buckets = hash_combine(
            namespaces, hasher.keys(_to_scaled_matrix(chunk["vector"])).view(np.uint64)
        ).view(np.int64)
        ids = np.repeat(chunk["id"].to_numpy(), hasher.tables)
        yield pa.record_batch(
            {
                "id": ids,
                "table": np.tile(table_ids, len(chunk)),
                "bucket": buckets.ravel(),
            }
        )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], hasher: HyperplaneLSH, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the link count (including duplicates) and component `root` of each tile member linked outside its ball."""
    for chunk in _rebatch_by_tile(batches):
        tile, side, table = (
            chunk[name].to_numpy() for name in ("tile", "side", "table")
        )
        ids, ball, copies = (
            chunk[name].to_numpy() for name in ("id", "ball", "copies")
        )
        vectors = _to_scaled_matrix(chunk["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        is_candidate = (
            (tile[:, None] == tile) & (side[:, None] == -side) & (ball[:, None] != ball)
        )
        a, b = np.nonzero(
            np.triu(
                is_candidate
                & (vectors @ vectors.T / np.outer(norms, norms) >= threshold),
                1,
            )
        )
        if not len(a):
            continue
        # Avoid double counting: keep a pair only in the first hash table where it collides.
        for table_idx, keys in enumerate(hasher.keys(vectors).T[: table.max()]):
            is_new = (keys[a] != keys[b]) | (table[a] <= table_idx)
            a, b = a[is_new], b[is_new]
        link_counts = (
            np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        ).astype(np.int64)
        roots = ids[label_components(len(ids), [np.stack([a, b])])]
        yield pa.record_batch({"id": ids, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into chunks sized for one matrix multiplication, without splitting any tile."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        tile_starts = run_start_indices(buffer["tile"].to_numpy())
        boundaries = tile_starts[run_start_indices(tile_starts // _CHUNK_ROWS)].tolist()
        yield from (buffer[start:stop] for start, stop in pairwise(boundaries))
        buffer = buffer[boundaries[-1] :]
    if buffer is not None:
        yield buffer


def _cosine_similarities(first: pa.Array, second: pa.Array) -> pa.Array:
    a = _to_scaled_matrix(first)
    b = _to_scaled_matrix(second)
    return pa.array(
        np.vecdot(a, b) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return the vectors as zero-padded matrix rows, each scaled by a power of two to lie between -1 and 1."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        vectors.flatten().cast(pa.float64()).to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
