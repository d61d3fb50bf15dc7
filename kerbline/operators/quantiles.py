"""Approximate (one-pass) and exact (two-pass) quantiles of numeric columns."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, get, lit, percentile_approx, posexplode

from kerbline.functions import quoted
from kerbline.operators.columns import fill_missing_summaries, unpivot_columns
from kerbline.operators.numbering import add_running_total
from kerbline.sources.tables import literal_table

# The sketch's relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 2_000

# Half-width of the bracket around a quantile: 1 / _ACCURACY for the sketch's error, plus the same
# for each of the two ranks that the quantile is interpolated between.
_BRACKET_MARGIN = 3 / _ACCURACY


def unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into rows of `column_name` and `value`, dropping null and NaN."""
    return unpivot_columns(df, columns, "double").filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the value count `n` and an `estimate` per column and `percent`, with rank error at most n / 2000."""
    estimates_df = (
        unpivot_numeric_columns(df, columns)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n"),
            percentile_approx(
                "value", [percentile / 100 for percentile in percentiles], _ACCURACY
            ).alias("found"),
        )
    )
    return (
        fill_missing_summaries(estimates_df, columns, ["n"])
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percent"))
        .select("column_name", "percent", "n", get("found", "index").alias("estimate"))
    )


def brackets(probabilities: Sequence[float]) -> Column:
    """Aggregate `value` into a lower and an upper bound for each quantile, as input to `exact_quantiles`."""
    bound_probabilities = [
        min(max(probability + sign * _BRACKET_MARGIN, 0.0), 1.0)
        for probability in probabilities
        for sign in (-1, 1)
    ]
    return percentile_approx("value", bound_probabilities, _ACCURACY)


def exact_quantiles(
    df: DataFrame,
    sketches: Mapping[str, tuple[int, Sequence[float]]],
    probabilities: Sequence[float],
) -> DataFrame:
    """Return the `quantile` per `column_name` and `share`, interpolated at zero-based rank share * (n - 1).

    `sketches` maps each column to its value count and its `brackets`. Spark's built-in exact
    `percentile` collects a column's values in one task. Here values outside the brackets are bucketed,
    which preserves the ranks inside them, and the few remaining values are ranked with a distributed running total.
    """
    columns = sorted(sketches)
    bucketed_df = df.selectExpr(
        *(
            f"{_coarsen_value_sql(name, *sketches[name])} AS {quoted(name)}"
            for name in columns
        )
    )
    counts_df = (
        unpivot_numeric_columns(bucketed_df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    ranked_df = add_running_total(counts_df, ["column_name", "value"], "n", "through")

    target_ranks, offset = [], 0
    for name in columns:
        count = sketches[name][0]
        for probability in probabilities:
            rank = probability * (count - 1)
            target_ranks.append(
                (
                    name,
                    probability,
                    offset + math.floor(rank),
                    offset + math.ceil(rank),
                    rank % 1,
                )
            )
        offset += count
    target_ranks_df = literal_table(
        df.sparkSession,
        target_ranks,
        "column_name string, share double, low bigint, high bigint, weight double",
    )
    neighbours_df = ranked_df.join(broadcast(target_ranks_df), "column_name").filter(
        "through > low AND through - n <= high"
    )
    return (
        neighbours_df.groupBy("column_name", "share", "weight")
        .agg(F.min("value").alias("below"), F.max("value").alias("above"))
        .selectExpr(
            "column_name",
            "share",
            "IF(below = above, below, below + weight * (above - below)) AS quantile",
        )
    )


def _coarsen_value_sql(column: str, count: int, bounds: Sequence[float]) -> str:
    """Build SQL that keeps values inside a bracket and maps the rest to just above the preceding bracket."""
    value_sql = f"CAST({quoted(column)} AS DOUBLE)"
    if count < _ACCURACY:
        return value_sql
    cases = [f"WHEN {value_sql} IS NULL OR isnan({value_sql}) THEN NULL"]
    bucket_value = -math.inf
    for low, high in sorted(zip(bounds[::2], bounds[1::2])):
        cases.append(
            f"WHEN {value_sql} < double('{low!r}') THEN double('{bucket_value!r}')"
        )
        cases.append(f"WHEN {value_sql} <= double('{high!r}') THEN {value_sql}")
        bucket_value = math.nextafter(high, math.inf)
    return f"CASE {' '.join(cases)} ELSE double('{bucket_value!r}') END"
