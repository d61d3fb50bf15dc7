"""Resample the sources of a corpus to target weights, in fixed-size blocks.

Blocks are apportioned to sources, and then to each source's shards, by the Sainte-Laguë method. The shard count
scales with source size, so a dominant source does not cause skew. Each shard's documents are concatenated in seeded
order into a circular token sequence. The shard's quota is read starting at a seeded block, wrapping around if the
source is upsampled. This repeats all words as evenly as possible and splits at most two documents per shard.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from kerbline.functions import ColumnOrName
from kerbline.llm.apportionment import sainte_lague
from kerbline.llm.frames import column
from kerbline.llm.words import WHITESPACE_WORD_PATTERN
from kerbline.operators.joins import equi_join, skew_join
from kerbline.operators.numbering import add_row_numbers
from kerbline.operators.staging import materialize, stores_result

_MAX_BLOCK_SIZE = 1024
_MIN_BLOCKS_PER_SOURCE = 1000
_RESULT_COLUMNS = ("source_size", "target", "taken", "pieces")


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return zeroifnull(regexp_count(text, lit(WHITESPACE_WORD_PATTERN))).cast("bigint")


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle` round-robin, in code point order with nulls last."""
    sources_df = materialize(docs.select(column(source_col).alias("source")).distinct())
    numbered_df = add_row_numbers(
        sources_df, [asc_nulls_last("source")], "number", start=0
    )
    return numbered_df.select(
        "source",
        get(lit(list(weight_cycle)), col("number") % len(weight_cycle)).alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    share: float = 1.0,
    max_repeats: int = 3,
    block_size: int | None = None,
    shard_size: int = 1 << 18,
    seed: int = 1,
) -> DataFrame:
    """Select the token ranges to sample from each document for a mix of `share` times the corpus size.

    Sizes are counts of words or other tokens. The mix is split between sources by `weights` (`source`, `weight`).
    Each target is capped at `max_repeats` times the source size, and the excess is redistributed to other sources.
    The default block size is 1,024 tokens, reduced if the smallest target would get under 1,000 blocks. A source's
    sampled size is within about one block of its target, or half a block per shard if it reaches the repeat cap.

    Adds `source_size`, the source's `target`, `taken` (tokens sampled, including repeats) and `pieces` (the `start`
    and `end` of each sampled range). The result depends only on the rows and the seed, not on the partitioning.

    Null is treated as a regular source. Sources without a positive weight are excluded from the mix, and duplicate
    weight entries are summed. Null or negative sizes count as 0. Each input row is a separate document, even with a
    null or duplicate id, and produces one output row, so empty input produces empty output. Other columns pass
    through; existing columns with an output column's name are overwritten.
    """
    if share < 0 or max_repeats < 1:
        raise ValueError("share must not be negative, and max_repeats must be positive")
    rows_df = docs.select(
        struct(*map(column, docs.drop(*_RESULT_COLUMNS).columns)).alias("row"),
        column(source_col).alias("source"),
        greatest(column(size_col).cast("bigint"), lit(0)).alias("size"),
        xxhash64(lit(seed), column(id_col)).alias("draw"),
    )
    sizes = materialize(rows_df.drop("row"))
    source_quotas_df = _compute_source_quotas(
        sizes, weights, share, max_repeats, block_size, shard_size
    )
    shard_quotas_df = _compute_shard_quotas(
        _assign_shards(sizes, source_quotas_df, sizes), max_repeats, seed
    )

    shard_keys = ["number", "shard"]
    shard_window = (
        Window.partitionBy(*shard_keys)
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sharded_df = _assign_shards(rows_df, source_quotas_df, sizes).join(
        shard_quotas_df, shard_keys, "left"
    )
    sharded_df = sharded_df.withColumn(
        "offset", F.sum("size").over(shard_window) - col("size")
    )
    pieces_sql = f"""
        filter(
            transform(sequence(0, {max_repeats}), lap -> named_struct(
                'start', greatest(begin - offset - lap * tape_size, 0),
                'end', least(zeroifnull(stop - offset - lap * tape_size), size))),
            piece -> piece.start < piece.end)"""
    taken_sql = (
        "aggregate(pieces, 0L, (total, piece) -> total + piece.end - piece.start)"
    )
    return (
        sharded_df.withColumn("pieces", expr(pieces_sql))
        .withColumn("taken", expr(taken_sql))
        .select("row.*", *_RESULT_COLUMNS)
    )


def explode_pieces(
    mixed_df: DataFrame, text_col: str = "text", size_col: str = "size"
) -> DataFrame:
    """Build the mixed corpus from the output of `mix_sources`. Sizes must be word counts.

    Returns one row per `piece` of a document (0-based), with only that piece's text and its word count as `taken`.
    """
    exploded_df = mixed_df.drop("piece").withColumn(
        "piece", explode(transform("pieces", lambda _, index: index))
    )
    span = get("pieces", "piece")
    span_length = span["end"] - span["start"]
    words = regexp_extract_all(
        column(text_col), lit(rf"{WHITESPACE_WORD_PATTERN}\s*"), 0
    )
    sliced_text = array_join(F.slice(words, span["start"] + 1, span_length), "")
    piece_text = when(span_length == column(size_col), column(text_col)).otherwise(
        sliced_text
    )
    return exploded_df.withColumns({text_col: piece_text, "taken": span_length}).drop(
        "pieces"
    )


@stores_result
def _compute_source_quotas(
    sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_repeats: int,
    block_size: int | None,
    shard_size: int,
) -> DataFrame:
    """Compute each source's `number`, size, target, number of `shards`, and `quota` in blocks of `block_size`."""
    totals_df = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(F.sum(col("size") + 1) / shard_size).alias("shards"),
    )
    valid_weights_df = weights.filter("weight > 0 AND weight < double('inf')")
    weights = valid_weights_df.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_df = materialize(
        equi_join(totals_df, weights, ["source"], "left", nulls_match=True)
    )
    sources_df = add_row_numbers(weighted_df, [asc_nulls_last("source")], "number")

    max_target = col("source_size") * max_repeats
    size_per_weight = _solve_size_per_weight(
        sources_df.withColumn("limit", max_target), share
    )
    sources_df = sources_df.withColumn(
        "target",
        least(zeroifnull(col("weight") * size_per_weight), max_target).cast("double"),
    )
    target_stats = (
        sources_df.filter("target > 0")
        .agg(zeroifnull(F.sum("target")), zeroifnull(F.min("target")))
        .first()
    )
    # Summation order can change the last digits of a floating-point sum, which must not affect the block count.
    total_target, min_target = (round(size + 0.25) for size in target_stats)
    block_size = block_size or min(
        max(min_target // _MIN_BLOCKS_PER_SOURCE, 1), _MAX_BLOCK_SIZE
    )
    apportionment_input_df = sources_df.filter("target > 0").selectExpr(
        "0 AS house",
        "number AS party",
        "target AS votes",
        f"{round(total_target / block_size)}L AS seats",
    )
    quotas_df = sainte_lague(apportionment_input_df).selectExpr(
        "party AS number", "quota"
    )
    return (
        sources_df.join(quotas_df, "number", "left")
        .drop("weight")
        .withColumn("block_size", lit(block_size))
    )


def _solve_size_per_weight(sources_df: DataFrame, share: float) -> float:
    """Solve for the size per unit of weight, redistributing the excess from sources capped at their `limit`."""
    rate = 0.0
    while True:
        is_capped = col("weight") * rate >= col("limit")
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("limit"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_rate = (
            (share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate < rate or math.isclose(next_rate, rate, rel_tol=1e-12):
            return rate
        rate = next_rate


def _assign_shards(
    rows_df: DataFrame, source_quotas_df: DataFrame, sizes: DataFrame
) -> DataFrame:
    joined_df = skew_join(
        rows_df,
        source_quotas_df,
        ["source"],
        left_id=["draw"],
        nulls_match=True,
        keys_like=sizes,
    )
    return joined_df.withColumn("shard", pmod("draw", "shards"))


@stores_result
def _compute_shard_quotas(sizes: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """Compute each shard's token count (`tape_size`) and the unwrapped `begin` and `stop` offsets of its blocks."""
    grouped_by_shard = sizes.filter("quota > 0 AND size > 0").groupBy(
        "number", "shard", "source", "quota", "block_size"
    )
    apportionment_input_df = grouped_by_shard.agg(F.sum("size")).toDF(
        "house", "party", "source", "seats", "block_size", "votes"
    )
    begin_sql = (
        f"pmod(xxhash64({seed}, source, party), ceil(votes / block_size)) * block_size"
    )
    return sainte_lague(apportionment_input_df).selectExpr(
        "house AS number",
        "party AS shard",
        "votes AS tape_size",
        f"{begin_sql} AS begin",
        f"{begin_sql} + least(quota * block_size, {max_repeats} * votes) AS stop",
    )
