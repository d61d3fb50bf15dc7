"""Approximate distinct counts and heavy hitters using fixed-memory sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    when,
    xxhash64,
)

from kerbline.functions import ColumnOrName, as_column
from kerbline.operators.columns import unpivot_columns

# 2^14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# Counters tracked per frequent value. Keeps the count error below a fifth of the frequency threshold.
_COUNTERS_PER_VALUE = 20


def distinct_estimate(column: ColumnOrName) -> Column:
    """Return an aggregate that estimates the number of distinct non-null values with HyperLogLog."""
    # Hash the values first, because the sketch ignores empty strings.
    hashed = when(as_column(column).isNotNull(), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _REGISTER_BITS))


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return values making up at least `min_support` of a column's `non_null` count, with a `count_estimate`.

    There are no false negatives, and no value below half of `min_support` is returned.
    """
    num_candidates = math.ceil(2 / min_support)
    num_counters = math.ceil(_COUNTERS_PER_VALUE / min_support)
    return (
        unpivot_columns(df, columns, "string")
        .filter("value IS NOT NULL")
        .groupBy("column_name")
        .agg(
            count("*").alias("non_null"),
            expr(f"approx_top_k(value, {num_candidates}, {num_counters}) AS top"),
        )
        .select(
            "column_name", "non_null", inline("top").alias("value", "count_estimate")
        )
        .filter(col("count_estimate") >= 0.75 * min_support * col("non_null"))
        .select("column_name", "value", "non_null", "count_estimate")
    )
