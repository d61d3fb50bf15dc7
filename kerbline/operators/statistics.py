"""Descriptive statistics for individual columns and column pairs."""

import math
from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from kerbline.functions import quoted
from kerbline.operators import quantiles
from kerbline.operators.columns import (
    count_per_column,
    fill_missing_summaries,
    numeric_columns,
    replace_nan_with_null,
)
from kerbline.operators.frequencies import count_values, summarize_counts
from kerbline.operators.joins import skew_join
from kerbline.operators.staging import materialize
from kerbline.sources.tables import literal_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
CORRELATION_SCHEMA = "column_a string, column_b string, n bigint, r double"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, kind and null count (including NaN), with the table's dimensions."""
    numeric_names = set(numeric_columns(df))
    type_rows = [
        (
            name,
            data_type,
            (
                "numeric"
                if name in numeric_names
                else "text" if data_type == "string" else "other"
            ),
        )
        for name, data_type in df.dtypes
    ]
    types_df = literal_table(
        df.sparkSession, type_rows, "column_name string, data_type string, kind string"
    )
    null_predicates = {name: f"{quoted(name)} IS NULL" for name in df.columns}
    null_counts_df = count_per_column(
        replace_nan_with_null(df), null_predicates, "nulls"
    )
    column_count = lit(len(df.columns)).alias("column_count")
    return null_counts_df.join(types_df, "column_name").select(
        "column_name",
        "position",
        "data_type",
        "kind",
        "row_count",
        column_count,
        "nulls",
    )


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample stddev, min, max and exact quartiles, ignoring null and NaN."""
    probabilities = list(QUARTILES.values())
    summary_df = materialize(
        quantiles.unpivot_numeric_columns(df, columns)
        .groupBy("column_name")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            quantiles.brackets(probabilities).alias("brackets"),
        )
    )
    sketches = dict.fromkeys(columns, (0, ())) | {
        row.column_name: (row.n, row.brackets) for row in summary_df.collect()
    }
    quartiles_df = (
        quantiles.exact_quantiles(df, sketches, probabilities)
        .groupBy("column_name")
        .agg(
            *(
                expr(f"max(IF(share = {probability}, quantile, NULL)) AS {name}")
                for name, probability in QUARTILES.items()
            )
        )
    )
    return fill_missing_summaries(
        summary_df.join(quartiles_df, "column_name"), columns, ["n"]
    ).select("column_name", "n", "mean", "std", "min_value", *QUARTILES, "max_value")


def describe_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, distinct count, and most frequent value with its frequency."""
    summary_df = summarize_counts(count_values(df, columns))
    return fill_missing_summaries(
        summary_df, columns, ["n", "distinct_values", "top_count"]
    )


def finite_range(column: str) -> Column:
    """Return an aggregate of a column's minimum and maximum finite values, both null if there are none."""
    value = col(quoted(column)).cast("double")
    finite_value = when(F.abs(value) < math.inf, value)
    return array(F.min(finite_value), F.max(finite_value))


def histogram(
    df: DataFrame, column: str, bins: int = 10, bounds: Sequence[float] | None = None
) -> DataFrame:
    """Count a column's finite values in equal-width bins, including empty bins. The last bin is right-inclusive.

    If all values are equal, the range is extended by 0.5 on each side. If there are none, the result is empty.
    Pass the column's `finite_range` as `bounds` if it is already known.
    """
    counts_df = (
        quantiles.unpivot_numeric_columns(df, [column])
        .filter("abs(value) < double('inf')")
        .withColumn("n", lit(1))
    )
    if bounds is None:
        counts_df = materialize(counts_df.groupBy("value").agg(count("*").alias("n")))
        bounds = counts_df.agg(finite_range("value")).first()[0]
    low, high = bounds
    if low is None:
        return literal_table(
            df.sparkSession,
            [],
            "bin int, lower_edge double, upper_edge double, n bigint",
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    span = high - low
    # Multiply before dividing so that an integer exactly on a bin edge falls in the upper bin.
    bin_number = least(
        floor(try_divide((col("value") - low) * bins, lit(span))) + 1, lit(bins)
    )
    bin_counts_df = counts_df.groupBy(bin_number.cast("int").alias("bin")).agg(
        F.sum("n").alias("n")
    )
    edges = [
        (index + 1, low + index * span / bins, low + (index + 1) * span / bins)
        for index in range(bins)
    ]
    all_bins_df = literal_table(
        df.sparkSession, edges, "bin int, lower_edge double, upper_edge double"
    )
    return all_bins_df.join(bin_counts_df, "bin", "left").fillna(0, ["n"])


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` for each ordered column pair, over the `n` rows where neither is null or NaN.

    `r` is null if either column is constant over those rows.
    """
    values_sql = ", ".join(map(_number, columns))
    value_pairs_df = (
        df.selectExpr(f"array({values_sql}) AS numbers")
        .selectExpr("numbers", "posexplode(numbers) AS (a, x)")
        .filter("x IS NOT NULL")
        .selectExpr("a", "x", "posexplode(numbers) AS (b, y)")
        .filter("a <= b AND y IS NOT NULL")
    )
    stats_df = value_pairs_df.groupBy("a", "b").agg(
        count("*").alias("n"), expr(_pearson_sql("x", "y", "a = b")).alias("r")
    )
    column_pairs_df = literal_table(
        df.sparkSession,
        [
            (column_a, column_b, min(a, b), max(a, b))
            for (a, column_a), (b, column_b) in product(enumerate(columns), repeat=2)
        ],
        "column_a string, column_b string, a int, b int",
    )
    return column_pairs_df.join(stats_df, ["a", "b"], "left").selectExpr(
        "column_a", "column_b", "coalesce(n, 0) AS n", "r"
    )


def correlations_agg(columns: Sequence[str]) -> Column:
    """Return the rows of `correlations` as an array aggregate, so a few columns can share another aggregation's pass."""

    def build_pair_struct(column_a: str, column_b: str) -> Column:
        x, y = (
            f"nvl2({_number(b)}, {_number(a)}, NULL)"
            for a, b in ((column_a, column_b), (column_b, column_a))
        )
        r = expr(_pearson_sql(x, y, str(column_a == column_b)))
        return struct(lit(column_a), lit(column_b), count(expr(x)), r)

    return array(*(build_pair_struct(*pair) for pair in product(columns, repeat=2)))


def compute_associations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `chi_square` and `cramers_v` for each string column pair, over its `n` non-null rows.

    Both are null if either column has fewer than two distinct values in those rows. The statistic is computed as
    n * (sum of count^2 / (row total * column total) - 1), so the contingency table can omit empty cells.
    """
    column_pairs = list(combinations(sorted(columns), 2))
    stack_args = ", ".join(
        f"{index}, {quoted(column_a)}, {quoted(column_b)}"
        for index, (column_a, column_b) in enumerate(column_pairs)
    )
    contingency_df = materialize(
        df.groupBy(*map(quoted, columns))
        .agg(count("*").alias("_rows"))
        .selectExpr(
            "_rows", f"stack({len(column_pairs)}, {stack_args}) AS (pair, a, b)"
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair", "a", "b")
        .agg(F.sum("_rows").alias("n"))
    )
    with_marginals_df = contingency_df
    for side, other_side in (("a", "b"), ("b", "a")):
        marginals_df = contingency_df.groupBy("pair", side).agg(
            F.sum("n").alias(f"n_{side}"),
            F.min(other_side).alias(f"first_{other_side}"),
        )
        with_marginals_df = skew_join(
            with_marginals_df,
            marginals_df,
            ["pair", side],
            left_id=[other_side],
            keys_like=contingency_df,
        )
    stats_df = with_marginals_df.groupBy("pair").agg(
        F.sum("n").alias("n"),
        expr("greatest(sum((n / n_a) * (n / n_b)) - 1, 0D) AS phi_square"),
        expr("least(count_if(b = first_b), count_if(a = first_a)) AS k"),
    )
    column_pairs_df = literal_table(
        df.sparkSession,
        [(index, *pair) for index, pair in enumerate(column_pairs)],
        "pair int, column_a string, column_b string",
    )
    return column_pairs_df.join(stats_df, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS n",
        "IF(k > 1, n * phi_square, NULL) AS chi_square",
        "IF(k > 1, sqrt(phi_square / (k - 1)), NULL) AS cramers_v",
    )


def _number(name: str) -> str:
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def _pearson_sql(x: str, y: str, is_same_column: str) -> str:
    """Build SQL for Pearson's r, clamped to [-1, 1] against rounding error. `x` and `y` must be null in the same rows."""
    r = f"nanvl(try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
    clamped = f"IF({is_same_column} OR abs({r}) > 1, sign({r}), {r})"
    return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {clamped}, NULL)"
