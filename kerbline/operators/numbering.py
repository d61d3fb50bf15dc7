"""Row numbers, running totals and ranks that never sort a whole table or group in one task.

Rows are range-partitioned by the sort order and materialized. A row's number is its index within
its partition plus the sizes of all preceding partitions. Materializing fixes the partition
boundaries, so the numbers do not change when an executor is lost.

Spark scans the input an extra time to sample the range boundaries, so materialize a large input first
if it is expensive to compute.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    zeroifnull,
)

from kerbline.functions import ColumnOrName
from kerbline.operators.joins import equi_join, skew_join
from kerbline.operators.staging import materialize, materialize_if_large

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    start: int = 1,
    codec: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers from `start`. `order_by` must have no ties. `codec` compresses the staged data."""
    partitioned_df = _range_partition_and_sort(df, order_by, codec)
    partition_offset = _lookup_by_partition(
        _compute_partition_offsets(partitioned_df, count("*"))
    )
    return partitioned_df.withColumn(
        output_col, partition_offset + col("_place") + start
    ).drop("_range", "_place")


def add_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of an integer column, including the current row."""
    partitioned_df = _range_partition_and_sort(df, order_by)
    offsets = _compute_partition_offsets(partitioned_df, F.sum(value_col))
    if len(offsets) > 1:
        # The window would hash-partition the ranges, giving some tasks several and others none.
        partitioned_df = partitioned_df.repartitionById(len(offsets), "_range")
    window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = _lookup_by_partition(offsets) + zeroifnull(
        F.sum(value_col).over(window)
    )
    return partitioned_df.withColumn(output_col, running_total).drop("_range", "_place")


def add_offset_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    offset: int,
) -> DataFrame:
    """Add `value` from the row `offset` rows ahead in the same group, like `lead` (or `lag` if negative)."""
    numbered_df = add_row_numbers(df, [*group_cols, *order_by], "_row")
    shifted_df = numbered_df.select(
        *group_cols, (col("_row") - offset).alias("_row"), value
    )
    return equi_join(
        numbered_df, shifted_df, [*group_cols, "_row"], "left", nulls_match=True
    ).drop("_row")


def add_group_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Number the rows of each group from 1, spreading large groups across tasks.

    Also adds `group_size` and `group_start`, the total number of rows in all preceding groups.
    """
    numbered_df = add_row_numbers(df, [*group_cols, *order_by], output_col, start=0)
    group_stats_df = numbered_df.groupBy(*group_cols).agg(
        F.min(output_col).alias("group_start"), count("*").alias("group_size")
    )
    joined_df = skew_join(
        numbered_df,
        materialize_if_large(group_stats_df),
        group_cols,
        left_id=[output_col],
        nulls_match=True,
    )
    return joined_df.withColumn(output_col, col(output_col) - col("group_start") + 1)


def top_n(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows in sort order, ranked from 1. Each task emits only its local top rows."""
    top_df = (
        df.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_df.withColumn(
        output_col, (monotonically_increasing_id() + 1).cast("int")
    )


def last_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the last `limit` rows by `order_by`, in ascending order."""
    return df.orderBy(*map(desc, order_by)).limit(limit).orderBy(*order_by)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `limit` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(col(output_col) <= limit)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName], codec: str | None = None
) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.selectExpr(
        "*",
        "spark_partition_id() AS _range",
        f"monotonically_increasing_id() & {_ROW_OFFSET_MASK} AS _place",
    )
    return materialize(indexed_df, codec)


def _compute_partition_offsets(
    partitioned_df: DataFrame, agg_expr: Column
) -> list[int]:
    """Return the exclusive prefix sum of `agg_expr` over partitions. Collects one value per partition."""
    has_multiple_files = len(partitioned_df.inputFiles()) > 1
    partition_totals = (
        dict(partitioned_df.groupBy("_range").agg(agg_expr).collect())
        if has_multiple_files
        else {}
    )
    return list(
        accumulate(
            (
                partition_totals.get(index) or 0
                for index in range(max(partition_totals, default=0))
            ),
            initial=0,
        )
    )


def _lookup_by_partition(offsets: Sequence[int]) -> Column:
    return expr(
        f"coalesce(get(array({', '.join(f'{offset}L' for offset in offsets)}), _range), 0)"
    )
