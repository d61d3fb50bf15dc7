"""Equi-joins that handle data skew by salting hot keys."""

from collections.abc import Sequence
from typing import Literal

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    grouping_id,
    lit,
    pmod,
    xxhash64,
)

from kerbline.functions import quoted
from kerbline.operators.staging import is_broadcastable, is_safely_broadcastable
from kerbline.session import get_shuffle_partitions

JoinType = Literal["inner", "left"]

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_SPLITS_PER_PARTITION = 4


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    *,
    left_id: Sequence[str],
    right_id: Sequence[str] = (),
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
    right_keys_like: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join on same-named key columns, salting hot keys to spread their rows across tasks.

    A right side within the broadcast threshold needs no shuffle and is joined directly. Otherwise
    hot keys are detected from a sample, their left rows are salted with a hash of `left_id`, and the
    matching right rows are replicated for each salt. Pass `right_id` if keys also repeat on the right,
    so that its hot keys are salted too. Sampling affects only partitioning: the result always equals
    a plain join. Salts are derived from ids rather than random numbers, so task retries are deterministic.

    Adaptive query execution splits skewed partitions only when a join reads directly from two shuffles,
    which is not the case if one side was just aggregated. `keys_like` is a DataFrame with the same keys
    as `left` that is cheaper to sample, and `right_keys_like` is the equivalent for `right`.

    Spark estimates size from compressed files. Set `may_broadcast=False` to prevent broadcasting either side.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot salt a {how} join")
    if not nulls_match:
        right = right.filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in on))
    if may_broadcast and is_broadcastable(right):
        return equi_join(left, right, on, how, nulls_match)

    left_hot_keys = _find_hot_keys(left if keys_like is None else keys_like, on)
    right_hot_keys = (
        _find_hot_keys(right if right_keys_like is None else right_keys_like, on)
        if right_id
        else None
    )
    salt_cols = []
    if left_hot_keys is not None:
        left = _salt_hot_keys(left, left_hot_keys, on, left_id, "_left_salt")
        right = _replicate_hot_keys(right, left_hot_keys, on, "_left_salt").drop(
            "_salts"
        )
        salt_cols.append("_left_salt")
    if right_hot_keys is not None:
        right = _salt_hot_keys(
            right, right_hot_keys, on, right_id, "_right_salt"
        ).withColumn("_matched", lit(True))
        left = _replicate_hot_keys(left, right_hot_keys, on, "_right_salt")
        salt_cols.append("_right_salt")
    joined_df = equi_join(
        left,
        right if may_broadcast else right.hint("merge"),
        [*on, *salt_cols],
        how,
        nulls_match,
    )
    if right_hot_keys is not None:
        # A replicated row matches under at least one salt, so its unmatched replicas are spurious.
        joined_df = joined_df.filter("_salts IS NULL OR _matched").drop(
            "_salts", "_matched"
        )
    return joined_df.drop(*salt_cols)


def equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Join on same-named key columns, keeping the left columns first and in their original order."""
    key_aliases = {key: f"_key{index}" for index, key in enumerate(on)}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{quoted(key)} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def enrich(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    row_id: Sequence[str],
    lookup_id: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left-join a lookup table that may have duplicate keys. Overlapping non-key columns get the `suffixes`."""
    overlapping_cols = set(df.columns).intersection(lookup_df.columns).difference(on)
    left_renames, right_renames = (
        {name: name + suffix for name in overlapping_cols} for suffix in suffixes
    )
    return skew_join(
        df.withColumnsRenamed(left_renames),
        lookup_df.withColumnsRenamed(right_renames),
        on,
        "left",
        left_id=[left_renames.get(name, name) for name in row_id],
        right_id=[right_renames.get(name, name) for name in lookup_id],
    )


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the keys that would fill over a quarter of a shuffle partition, with their salt count as `_salts`.

    There are at most four hot keys per partition regardless of table size, so the result is broadcast.
    """
    key_cols = list(map(quoted, on))
    keys_df = df.select(*key_cols)
    if is_safely_broadcastable(keys_df):
        return None
    spark = df.sparkSession
    num_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(spark)
    counts_df = (
        keys_df.sample(_SAMPLE_FRACTION, seed=1)
        .groupingSets([key_cols, []], *key_cols)
        .agg(count("*").alias("_rows"), (grouping_id() != 0).alias("_is_total"))
    )
    top_counts = counts_df.orderBy(desc("_rows")).limit(num_splits + 1).toArrow()
    rows_per_split = (pc.max(top_counts["_rows"]).as_py() or 0) / num_splits
    hot_keys = top_counts.filter(
        ~pc.field("_is_total")
        & (pc.field("_rows") > max(rows_per_split, _MIN_SAMPLED_ROWS))
    )
    if not hot_keys.num_rows:
        return None
    num_salts = ceil(col("_rows") / rows_per_split).alias("_salts")
    return broadcast(
        spark.createDataFrame(hot_keys, counts_df.schema).select(*key_cols, num_salts)
    )


def _salt_hot_keys(
    df: DataFrame,
    hot: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    salt_col: str,
) -> DataFrame:
    salt = pmod(xxhash64(*map(quoted, row_id)), coalesce("_salts", lit(1)))
    return (
        equi_join(df, hot, on, "left", nulls_match=True)
        .withColumn(salt_col, salt)
        .drop("_salts")
    )


def _replicate_hot_keys(
    df: DataFrame, hot: DataFrame, on: Sequence[str], salt_col: str
) -> DataFrame:
    exploded_salts = expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    return equi_join(df, hot, on, "left", nulls_match=True).withColumn(
        salt_col, exploded_salts
    )
